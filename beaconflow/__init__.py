"""beaconflow: Spark-native cleaning of device-telemetry access logs.

The package turns raw web-server access-log lines that carry device telemetry
into per-application tables of string columns, in batch or as a stream:

* ``functions``  column expressions for one log line (request, codec, payload, IP);
* ``operators``  DataFrame-in, DataFrame-out transforms (parse, classify, range join,
  field specs, projection, offsets, analytics);
* ``sources``    table, stream and configuration readers;
* ``sinks``      routed, by-name, schema-evolving and idempotent writers;
* ``streaming``  Structured Streaming jobs built from the same transforms;
* ``plans``      named end-to-end jobs taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
