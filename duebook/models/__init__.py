"""Models for prioritizing collections, trained with Spark ML on features built from the feeds."""
