"""tiermart: an order-management lakehouse built on Spark DataFrames.

Raw change feeds land in append-only bronze tables, pass data-quality rules
and latest-row upserts into silver, and feed a star schema in gold. A metric
layer answers business questions at any grain, master-data edits are laid
over customers, and a price regressor is trained, gated and used for batch
scoring. Everything is expressed with the DataFrame, Structured Streaming and
MLlib APIs so Catalyst plans the work and executors do it.
"""

__version__ = "0.1.0"
