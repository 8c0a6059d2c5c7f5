"""DataFrame transformations for the roster, the five per-customer feature tables and the master table.

Each feed is aggregated to one row per customer before it is joined to the roster, which avoids join skew.
With a roster, a feature table contains exactly the roster's customers; otherwise, those in the feed.
"""
