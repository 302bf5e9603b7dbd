"""meterflow: leak detection for fleets of smart water meters, as Spark DataFrame jobs.

Raw meter messages are decoded into hourly readings (``operators.readings``), the
rule-based and model-based detectors run per meter series (``operators.*``), and
the verdict, risk report and consumption profiles are assembled in ``plans``.
Every operator is a lazy ``DataFrame -> DataFrame`` function; nothing is pulled to
the Spark driver except small scalars such as a run time.
"""

DEFAULT_KEYS = ("device_name",)
"""A series is all readings of one exact device name (null is its own series)."""

UPLINK_TIES = ("message_date", "uplink_id", "pos")
"""Order of readings that share a timestamp, for readings decoded from uplinks."""

EXPORT_TIES = ("row_pos", "pos")
"""Order of readings that share a timestamp, for readings decoded from a text export."""
