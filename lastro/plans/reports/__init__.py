"""Management reports on branches, accounts, customers and credit."""
