"""Reports on the feeds for collections managers: payments, dialing, outcomes, coverage and data quality.

Each report takes a SparkSession and a table source and returns a DataFrame. Feed rows are not deduplicated
unless a report says otherwise.
"""
