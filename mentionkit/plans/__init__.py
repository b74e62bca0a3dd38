"""Named jobs and reports. Each public function takes DataFrames, or a
SparkSession and the folder holding the raw tables, and returns a DataFrame."""
