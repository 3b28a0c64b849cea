"""PII protection through role-based views and masked exports."""
