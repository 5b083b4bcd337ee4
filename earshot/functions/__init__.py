"""Column expressions: JSON reading, bearer tokens, paging and time arithmetic."""
