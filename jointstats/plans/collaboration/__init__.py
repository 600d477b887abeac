"""Cross-party analyses over protected views or open shares."""
