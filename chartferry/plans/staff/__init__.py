"""Reports on staff roles, accounts and assignments across the chart and voice/messaging systems."""
