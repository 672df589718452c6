"""Reading raw trip files, validating records and writing the parsed trip table."""
