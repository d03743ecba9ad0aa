"""Multi-step jobs that modify stored state: loads, downloads, exports and SQL deployment."""
