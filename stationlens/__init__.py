"""stationlens: daily weather-station analytics as Spark DataFrame jobs.

The package turns landed station observations into curated daily tables and
answers questions about them (extremes, weather spells, climate summaries,
station continuity), always as lazy DataFrame plans that Catalyst optimises.

Layout:
    functions/  column expressions: typing of landed text, day conditions,
                great-circle geometry, display formatting
    sources/    readers and writers: the landing zone, curated Parquet,
                catalog tables and landed CSV files
    operators/  reusable DataFrame operators: consecutive-day runs, ranking,
                latest-wins merges and the grid nearest-neighbour search
    plans/      the jobs themselves, one function per question
    streaming/  Structured Streaming versions of the ingest jobs
    jobs        entry points taking (spark, root) that read the input tables
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
