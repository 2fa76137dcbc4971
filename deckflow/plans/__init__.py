"""Jobs: each public function takes ``(spark, root)`` — ``root`` being the folder that holds
the catalog tables as Parquet — plus optional parameters, and returns a DataFrame."""
