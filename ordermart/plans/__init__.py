"""Jobs and named reports that read a data folder and return DataFrames."""
