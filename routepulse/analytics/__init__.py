"""Feed quality and bus service analytics that supplement the dashboard."""
