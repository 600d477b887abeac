"""Data governance: discovery, access control, disclosure control, differential privacy and audits."""
