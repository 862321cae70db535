"""walletscope: e-wallet customer analytics as Spark DataFrame jobs.

The package turns raw customer extracts, analyst uploads, merchant category
reports and advisor questions into segmentation, profiling, trend and
forecast tables.  Every operator takes and returns DataFrames so Catalyst
plans the work; only model-sized results (centres, statistics) reach the
Spark driver.

Layout:
    sources    reading the tables, current versions, upload parsing, CSV export
    functions  column expressions shared by operators (cleaning, bins, rules)
    operators  DataFrame -> DataFrame building blocks
    plans      end-to-end jobs that read a table folder and write results
    streaming  Structured Streaming ingestion jobs
"""

__all__ = ["session"]
