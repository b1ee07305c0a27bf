"""Complete jobs over named tables; each takes a session and a data folder."""
