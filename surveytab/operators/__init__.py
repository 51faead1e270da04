"""Survey estimation and table-shaping operators over DataFrames."""
