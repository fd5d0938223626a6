"""Raw record sources: text files, message topics and the historical input archive."""
