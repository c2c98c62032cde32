"""End-to-end analyses, one module per product area.  Each public function
takes a SparkSession and the folder holding the raw tables and returns a
DataFrame; the pure transformations they compose take DataFrames."""
