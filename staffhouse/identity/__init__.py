"""Entity resolution: matching ids, rows and spellings that refer to the same person or location."""
