"""Writers: text renderings and hourly bucketed text files (batch and streaming)."""
