"""Detectors and summaries: lazy DataFrame -> DataFrame operators over hourly readings.

Every operator takes ``keys``, the columns that name a series (by default the
device name), and works on all series at once; there is no loop over meters.
"""
