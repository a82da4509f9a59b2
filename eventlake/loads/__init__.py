"""Loading landed files into the event tables and keeping the summary current."""
