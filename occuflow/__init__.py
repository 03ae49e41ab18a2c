"""occuflow: room-occupancy analytics over building-sensor feeds, on Spark.

Four sensor feeds (CO2, humidity, light, temperature) arrive as JSON messages
in a topic log, as landed thermostat CSV files and as light-meter API polls.
The library decodes them, aligns them per site, room and minute, converts
temperatures to Celsius, gates every minute frame on completeness, scores
occupancy with a supplied model and keeps history and latest-state tables.

Layout:

- ``functions``  column expressions (wire formats, unit conversion, models)
- ``sources``    table, topic-log, CSV-file and sample readers and writers
- ``operators``  DataFrame -> DataFrame building blocks
- ``plans``      end-to-end jobs taking ``(spark, tables_dir)``
- ``streaming``  Structured Streaming forms of the jobs
"""

__version__ = "0.1.0"
