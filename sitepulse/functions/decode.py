"""Strict decoding of JSON UI event records into the 17-field event schema.

A record is the text of one stream message. Trimmed of white space it must be
a JSON object (one event) or an array of objects (one event per element).
Fields match by exact, case-sensitive name; unknown fields are ignored and a
missing or JSON-null field gives NULL.

* String fields take a JSON string as is, or a number or boolean as its text
  in the record: ``12.0`` gives ``"12.0"``, which is no integer id.
* ``page``, ``adId``, ``placementId`` and ``count`` need a JSON integer within
  INT range; ``"2"``, ``1.5`` or ``3000000000`` make the record bad.
* ``timestamp`` must be a string holding ``yyyy-MM-dd`` or an ISO-8601
  date-time with a ``Z`` or ``+hh:mm`` offset; it becomes the UTC event day.

An object that repeats a key is not valid JSON here, as its value is uncertain.
A bad record, or an array with one bad element, yields no event; it carries a
``reason`` instead so it can be quarantined. Everything runs as Catalyst
expressions over Spark's VARIANT type: one parse per record, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.dates import iso_text_to_utc_date
from sitepulse.functions.ids import strip_space
from sitepulse.schema import EVENT_FIELDS, EVENT_INT_FIELDS, EVENT_STRING_FIELDS

# A number outside strings, and everything from the last one up to it.
_NUMBER = r'\G((?:[^"\d-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?\d[\d.eE+-]*+)'
_INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Column holding the decode result: struct<reason STRING, events ARRAY<STRUCT<...>>>.
DECODED = "_decoded"


def _field(elem: Column, name: str) -> Column:
    """Variant of one top-level field; NULL when absent."""
    return F.try_variant_get(elem, f"$.{name}", "variant")


def _is_absent_or_null(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


_TYPED = EVENT_INT_FIELDS + ("timestamp",)


def _literal_text(elem: Column, index: Column, name: str) -> Column:
    """A string field's text. Parsed numbers can lose zeros, digits or a sign, so these come from the quoted copy."""
    value = F.try_variant_get(elem, f"$.{name}", "string")
    number = F.col("_quoted").isNotNull() & F.schema_of_variant(_field(elem, name)).rlike("^(DECIMAL|DOUBLE|FLOAT|[A-Z]*INT$)")
    return F.when(number, F.try_variant_get(F.get("_quoted", index), f"$.{name}", "string")).otherwise(value)


def _extract(elem: Column, index: Column) -> Column:
    """Step 1 per element: each field read once from the variant."""
    return F.struct(
        F.startswith(F.schema_of_variant(elem), F.lit("OBJECT")).alias("is_object"),
        *[_literal_text(elem, index, n).alias(n) for n in EVENT_STRING_FIELDS],
        *[_field(elem, n).alias(f"{n}_v") for n in _TYPED],
    )


def _classify(s: Column, digit_strings: bool) -> Column:
    """Step 2 per element: the JSON type of the typed fields, and their values."""
    kinds = {n: F.schema_of_variant(s[f"{n}_v"]) for n in _TYPED}

    def integer(name: str) -> Column:
        value = F.when(kinds[name].isin(*_INTEGRAL_TYPES), F.try_variant_get(s[f"{name}_v"], "$", "int"))
        text = F.try_variant_get(s[f"{name}_v"], "$", "string")
        quoted = (kinds[name] == F.lit("STRING")) & text.rlike(r"\A-?[0-9]+\z")
        return value.when(quoted, text.try_cast("int")) if digit_strings else value

    return F.struct(
        s["is_object"].alias("is_object"),
        *[s[n].alias(n) for n in EVENT_STRING_FIELDS],
        *[_is_absent_or_null(s[f"{n}_v"]).alias(f"{n}_absent") for n in _TYPED],
        *[integer(n).alias(n) for n in EVENT_INT_FIELDS],
        F.when(kinds["timestamp"] == F.lit("STRING"), F.try_variant_get(s["timestamp_v"], "$", "string"))
        .alias("timestamp_text"),
    )


def _finish(s: Column) -> Column:
    """Step 3 per element: the event day and the first failed check, if any."""
    text = s["timestamp_text"]
    day = iso_text_to_utc_date(text)
    failures: list[tuple[Column, str]] = [(~s["is_object"], "array element is not a JSON object")]
    for name in EVENT_INT_FIELDS:
        failures.append((~s[f"{name}_absent"] & s[name].isNull(),
                         f"{name} is not a JSON integer within INT range"))
    failures.append((~s["timestamp_absent"] & text.isNull(), "timestamp is not a JSON string"))
    failures.append((text.isNotNull() & day.isNull(),
                     "timestamp is not a date or an ISO-8601 date-time with offset"))
    reason: Column = F.lit(None).cast("string")
    for failed, message in reversed(failures):
        reason = F.when(failed, F.lit(message)).otherwise(reason)
    values = {**{n: s[n] for n in EVENT_STRING_FIELDS}, **{n: s[n] for n in EVENT_INT_FIELDS}, "timestamp": day}
    return F.struct(reason.alias("reason"), *[values[f].alias(f) for f in EVENT_FIELDS],
                    text.alias("timestamp_text"))


def _with_elements(df: DataFrame, value_col: str) -> DataFrame:
    """Adds ``_top`` (record-level reason), ``_els`` (array of element variants) and ``_quoted``.

    ``_quoted`` holds the elements with every number written as a string, for
    the few records with a decimal number, a ``-0`` or one of over 38 digits, else NULL.

    Each step is its own projection, so the optimizer keeps one parse per
    record instead of inlining the parse into every expression that uses it.
    """
    trimmed = df.withColumn("_t", strip_space(value_col))
    # The parser ignores what follows a complete value. So the text is parsed as the first element of an
    # array that ends in the text's own hash, which shows whether the whole text was one value.
    check = F.xxhash64("_t")
    framed = trimmed.withColumn("_f", F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), "_t", F.lit(","), check.cast("string"), F.lit("]"))), "$", "array<variant>"))
    parsed = framed.withColumn("_v", F.when(
        (F.size("_f") == 2) & (F.try_variant_get(F.try_element_at("_f", F.lit(2)), "$", "long") == check),
        F.try_element_at("_f", F.lit(1)))).withColumn("_c", F.substring("_t", 1, 1))
    shaped = parsed.withColumn(
        "_els",
        F.when(F.col("_c") == F.lit("{"), F.array("_v"))
        .when(F.col("_c") == F.lit("["), F.try_variant_get("_v", "$", "array<variant>")),
    ).withColumn(
        "_quoted",
        F.when(F.col("_t").rlike(r"[:\[,]\s*(?:-?\d+[.eE]|-0|-?\d{39})"), F.try_variant_get(F.try_parse_json(F.concat(
            F.when(F.col("_c") == F.lit("{"), F.lit("[")).otherwise(F.lit("")),
            F.regexp_replace("_t", _NUMBER, '$1"$2"'),
            F.when(F.col("_c") == F.lit("{"), F.lit("]")).otherwise(F.lit("")))), "$", "array<variant>")),
    ).withColumn(
        "_top",
        F.when(F.col(value_col).isNull() | (F.col("_t") == F.lit("")), F.lit("empty record"))
        .when(F.col("_v").isNull(), F.lit("not valid JSON"))
        .when(F.col("_els").isNull(), F.lit("not a JSON object or array of objects")),
    )
    return shaped.drop("_t", "_f", "_v", "_c")


def with_decoded(df: DataFrame, value_col: str = "value", digit_strings: bool = False) -> DataFrame:
    """Attach the decode result of ``value_col`` as column ``_decoded``.

    ``_decoded`` is struct<reason STRING, events ARRAY<STRUCT<17 fields,
    timestamp_text>>>; ``reason`` is NULL for a good record and ``events``
    then holds its events in element order (empty for ``[]``). With
    ``digit_strings`` the integer fields also accept a JSON string of digits.
    """
    els = _with_elements(df, value_col)
    step1 = els.withColumn("_s", F.transform("_els", _extract)).drop("_els", "_quoted")
    step2 = step1.withColumn("_s", F.transform("_s", lambda s: _classify(s, digit_strings)))
    step3 = step2.withColumn("_s", F.transform("_s", _finish))
    elem_reason = F.try_element_at(F.filter("_s", lambda e: e["reason"].isNotNull()), F.lit(1))["reason"]
    out = step3.withColumn(
        DECODED, F.struct(F.coalesce(F.col("_top"), elem_reason).alias("reason"), F.col("_s").alias("events"))
    )
    return out.drop("_s", "_top")


def explode_events(decoded: DataFrame, keep: list[str] | tuple[str, ...] = (),
                   with_timestamp_text: bool = False) -> DataFrame:
    """One row per event of each good record, with ``element_index`` and the 17 fields.

    ``with_timestamp_text`` adds the event time text as sent, for jobs that
    need the instant rather than the day.
    """
    # Bad records explode a NULL array and give no rows. A filter would be
    # pushed below the decode and make Spark evaluate the decode twice.
    good = F.when(F.col(f"{DECODED}.reason").isNull(), F.col(f"{DECODED}.events"))
    rows = decoded.select(*keep, F.posexplode(good).alias("element_index", "_e"))
    return rows.select(
        *keep,
        F.col("element_index").cast("int").alias("element_index"),
        *[F.col(f"_e.{f}").alias(f) for f in EVENT_FIELDS],
        *([F.col("_e.timestamp_text")] if with_timestamp_text else []),
    )


def bad_records(decoded: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Records that failed decoding, with the reason of the first failed check."""
    # One generated row per bad record, for the same reason as in explode_events.
    reason = F.col(f"{DECODED}.reason")
    return decoded.select(*keep, F.explode(F.when(reason.isNotNull(), F.array(reason))).alias("reason"))


def event_objects(df: DataFrame, value_col: str, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per object of object-shaped records: ``element_index`` and the ``element`` as a VARIANT.

    A record counts when it is an object or an array whose elements are all
    objects, even if it is bad for other reasons.
    """
    shaped = _with_elements(df, value_col)
    objects = F.when(
        F.col("_top").isNull()
        & F.forall("_els", lambda e: F.startswith(F.schema_of_variant(e), F.lit("OBJECT"))),
        F.col("_els"),
    )
    return shaped.select(*keep, F.posexplode(objects).alias("element_index", "element"))


def timestamp_texts(df: DataFrame, value_col: str, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Timestamp strings of every element of object-shaped records.

    One row per element of :func:`event_objects` whose ``timestamp`` is a JSON
    string, with its ``element_index``.
    """
    rows = event_objects(df, value_col, keep)
    tv = _field(F.col("element"), "timestamp")
    return rows.where(F.schema_of_variant(tv) == F.lit("STRING")).select(
        *keep,
        F.col("element_index").cast("int").alias("element_index"),
        F.try_variant_get(tv, "$", "string").alias("timestamp_text"),
    )
