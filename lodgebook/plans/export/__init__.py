"""The relational CSV export, and the SQL reports over it."""
