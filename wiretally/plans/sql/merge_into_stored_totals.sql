FROM $merged_totals
