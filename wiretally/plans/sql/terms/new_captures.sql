-- The files that an import into the stored totals takes.
SELECT min(file_name) AS file_name
FROM $sound_captures
WHERE file_token NOT IN (SELECT file_token FROM stored_ledger)
GROUP BY file_token
