"""Column expressions for loosely typed JSON, UTC timestamps, labels, pricing and safe arithmetic."""
