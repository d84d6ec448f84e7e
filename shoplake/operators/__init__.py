"""Reports and checks over the shop tables, as DataFrame functions."""
