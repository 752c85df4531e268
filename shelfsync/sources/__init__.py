"""Reading tables under their declared schemas, parsing uploads, and storage."""
