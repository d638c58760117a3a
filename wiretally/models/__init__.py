"""Models trained on network traffic. All are deterministic across runs."""
