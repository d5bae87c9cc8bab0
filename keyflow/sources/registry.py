"""Payload schemas by id, read from a registry table.

The registry table has ``schema_id, subject, version, schema_text,
registered_at``.  It is metadata, a handful of rows per subject, so it is read
once on the driver and shipped to tasks inside the decoder.  Of subjects a job
does not read, only ids and versions are fetched.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
