"""Reading, counting, laying out and copying the shop tables."""
