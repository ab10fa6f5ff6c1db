"""Row-level expressions for exact price arithmetic, HTML and cell parsing, time and messages."""
