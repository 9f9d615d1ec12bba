"""Jobs that read the tables of a data folder and return one result each."""
