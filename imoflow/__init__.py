"""imoflow: property-listing ingestion, normalization and price history on Spark DataFrames."""
