"""Jobs over a folder of raw tables: each public function takes ``(spark, base)`` and returns
the result DataFrame of one query or job."""
