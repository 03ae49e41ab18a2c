"""Decoding the topic log into typed readings, in one pass.

Each message is read once: its key is matched to a site, its value is parsed
by the shape of its topic, and the result is either a list of readings or one
quarantine reason. Flat topics (CO2, humidity, light) give one reading per
message; a thermostat array gives one reading per element.

Shapes (all timestamps ``yyyy-MM-dd'T'HH:mm:ss``, read as UTC):

- ``carbonsense``: ``{"timestamp", "room_id", "co2"}``
- ``moisturemate``: ``{"timestamp", "room_id", "humidity", "humidity_ratio"}``
- ``luxmeter``: ``{<room_id>: {"timestamp", "light_level"}}``; the first key counts
- ``smart_thermo``: ``[{"timestamp", "room_id", "temperature"}, ...]``

Measures may be numbers with or without a fraction, ``NaN`` or ``null``; a
missing member or a value of another type makes the message invalid. Members
outside the shape are ignored.

Quarantine reasons, first that applies: ``unknown_key`` (no site has the key),
``null_value`` (value null, empty or the JSON ``null``), ``bad_json``
(not JSON), ``bad_shape`` (JSON, but not the topic's shape).
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occuflow.functions.wire import is_json, is_number_or_null, json_values, number, only, parse_wire_ts, string
from occuflow.schemas import (
    CO2_TOPIC,
    HUMIDITY_TOPIC,
    LIGHT_TOPIC,
    READING_TYPE,
    SENSOR_TOPICS,
    THERMO_TOPIC,
)
from occuflow.sources.tables import controller_sizes


# Members are read as variants, which keep their JSON type; others are skipped.
FLAT_SHAPE = "struct<timestamp:variant,room_id:variant,co2:variant,humidity:variant,humidity_ratio:variant>"
LIGHT_SHAPE = "struct<timestamp:variant,light_level:variant>"
THERMO_SHAPE = "array<struct<timestamp:variant,room_id:variant,temperature:variant>>"

# Gateways write the members of a shape in its order, with strings that need no escapes and short numbers.
# In such a text the quotes alone tell where each value stands, which takes a fraction of the time of reading JSON.
# The characters are listed one by one, since Java finds them in a table then.
PLAIN_CHARACTERS = "".join(re.escape(chr(c)) for c in [*range(0x20, 0x7F), *range(0xA0, 0x100)] if chr(c) not in '"\\')
PLAIN_STRING = f'"[{PLAIN_CHARACTERS}]*+"'
PLAIN_NUMBER = r"(?:(?:-?[1-9]\d{0,14}|0)(?:\.\d{1,15})?|NaN|null)"


def _plain(form: str) -> str:
    """The pattern of a form: JSON with S for a string and N for a number; a blank may follow a colon or comma."""
    tokens = {"S": PLAIN_STRING, "N": PLAIN_NUMBER, "(": "(?:", ")": ")*+", ":": ": ?", ",": ", ?"} | {c: re.escape(c) for c in "{}[]"}
    return r"\A" + "".join(tokens.get(t, t) for t in re.findall(r'"\w+"|.', form)) + r"\z"


THERMO_ELEMENT = '{"timestamp":S,"room_id":S,"temperature":N}'
PLAIN_FORMS = {
    CO2_TOPIC: _plain('{"timestamp":S,"room_id":S,"co2":N}'),
    HUMIDITY_TOPIC: _plain('{"timestamp":S,"room_id":S,"humidity":N,"humidity_ratio":N}'),
    LIGHT_TOPIC: _plain('{S:{"timestamp":S,"light_level":N}}'),
    THERMO_TOPIC: _plain(f"[{THERMO_ELEMENT}(,{THERMO_ELEMENT})]"),
}


def _reading(element_no: Column, ts: Column, room_id: Column, **measures: Column) -> Column:
    """A READING_TYPE struct; measures not given are null."""
    fields = [
        element_no.cast("int").alias("element_no"),
        ts.alias("timestamp"),
        room_id.cast("string").alias("room_id"),
    ]
    for name in ("co2", "humidity", "humidity_ratio", "light_level", "temperature_f"):
        value = measures.get(name)
        fields.append((value if value is not None else F.lit(None)).cast("double").alias(name))
    return F.struct(*fields)


def _once(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """Add columns that are computed exactly once per row.

    The results pass through a one-element generator, so the optimizer can
    neither inline the expressions into several consumers nor push a later
    filter below them; each JSON text is parsed a single time. They are
    computed before it, because Spark interprets a generator's own expressions
    and compiles those of a projection.
    """
    packed = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select(*keep, packed.alias("_packed")).select(*keep, F.inline(F.array("_packed")))


def _thermo_element(e: Column) -> Column:
    """An element's values, read once, and whether its temperature has the right type."""
    temperature = e.getField("temperature")
    return F.struct(
        parse_wire_ts(string(e.getField("timestamp"))).alias("ts"),
        string(e.getField("room_id")).alias("room_id"),
        number(temperature).alias("temperature_f"),
        is_number_or_null(temperature).alias("typed"),
    )


def _thermo_element_ok(e: Column) -> Column:
    return e.getField("ts").isNotNull() & e.getField("room_id").isNotNull() & F.coalesce(e.getField("typed"), F.lit(False))


def plain_parts(topic: Column, text: Column) -> Column:
    """What stands between the quotes of a text of its topic's plain form; null for any other text, which may be JSON as well."""
    is_plain = reduce(lambda found, form: found.when(topic == form[0], text.rlike(form[1])), PLAIN_FORMS.items(), F)
    return F.when(is_plain, F.split(text, '"'))


def _plain_number(part: Column) -> Column:
    """The number in a part between two strings, with the punctuation around it."""
    return F.nullif(F.btrim(part, F.lit(":,{}[] ")), F.lit("null")).cast("double")


def _plain_elements(parts: Column) -> Column:
    """The elements of a plain thermostat array, as ``_thermo_element`` gives them; each takes ten parts."""

    def element(i: Column) -> Column:
        return F.struct(
            parse_wire_ts(F.get(parts, i + 3)).alias("ts"),
            F.get(parts, i + 7).alias("room_id"),
            _plain_number(F.get(parts, i + 10)).alias("temperature_f"),
            F.lit(True).alias("typed"),
        )

    return F.transform(F.sequence(F.lit(0), F.size(parts) - 11, F.lit(10)), element)


def _first_member(objects: Column) -> Column:
    return F.try_element_at(F.map_entries(only(objects)), F.lit(1))


def _first_room(text: Column) -> Column:
    """The first member of a light message: its room and the reading's members.

    Most messages hold nothing but rooms. Where a later member is no object,
    the message is read again with values of any type.
    """
    any_type = _first_member(json_values(text, "map<string,variant>"))
    members = [F.try_variant_get(any_type.getField("value"), f"$.{m}", "variant").alias(m) for m in ("timestamp", "light_level")]
    return F.coalesce(
        _first_member(json_values(text, f"map<string,{LIGHT_SHAPE}>")),
        F.when(any_type.isNotNull(), F.struct(any_type.getField("key").alias("key"), F.struct(*members).alias("value"))),
    )


def decode_messages(messages: DataFrame, sites: DataFrame) -> DataFrame:
    """Every topic-log message with its site, readings and quarantine reason.

    Output columns: topic, partition, offset, msg_ts (append time), key_text,
    site_id, payload (value as text), reason (null when decoded) and
    readings (array of READING_TYPE; null when quarantined).

    The site lookup is an equi-join on the key text; the sites table is a
    dimension, so the planner broadcasts it when its estimated size is under
    the broadcast threshold (re-checked on runtime sizes by adaptive
    execution) and uses a shuffle join otherwise.
    """
    site_keys = sites.select(F.col("site_code").alias("key_text"), "site_id")
    msgs = messages.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("msg_ts"),
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("payload"),
    ).join(site_keys, "key_text", "left")
    base = ["topic", "partition", "offset", "msg_ts", "key_text", "site_id", "payload"]
    topic = F.col("topic")
    text = F.col("payload")

    is_light, is_thermo = topic == LIGHT_TOPIC, topic == THERMO_TOPIC
    # 1. Parse the payload once, by the shape of its topic; a plain text needs no JSON parser.
    split = _once(msgs, base, parts=plain_parts(topic, text))
    parts = F.col("parts")
    is_plain = parts.isNotNull()
    parsed = _once(
        split,
        [*base, "parts"],
        flat=F.when(~is_plain & topic.isin(CO2_TOPIC, HUMIDITY_TOPIC), json_values(text, FLAT_SHAPE)),
        light=F.when(~is_plain & is_light, _first_room(text)),
        thermo=F.when(~is_plain & is_thermo, json_values(text, THERMO_SHAPE)),
    )
    # 2. Read the timestamp and measures once per message.
    flat, light = only(F.col("flat")), F.col("light")
    measure = (
        F.when(topic == CO2_TOPIC, flat.getField("co2"))
        .when(topic == HUMIDITY_TOPIC, flat.getField("humidity"))
        .when(is_light, light.getField("value").getField("light_level"))
    )
    ratio = flat.getField("humidity_ratio")
    ts_text = string(F.when(is_light, light.getField("value").getField("timestamp")).otherwise(flat.getField("timestamp")))
    room = F.when(is_light, light.getField("key")).otherwise(string(flat.getField("room_id")))
    part = lambda i, of_light: F.get(parts, F.when(is_light, of_light).otherwise(i))
    # A light message may leave out its level.
    typed = (is_number_or_null(measure) | (is_light & measure.isNull())) & ((topic != HUMIDITY_TOPIC) | is_number_or_null(ratio))
    values = _once(
        parsed,
        base,
        arr=F.when(is_plain & is_thermo, _plain_elements(parts)).when(is_thermo, F.transform(only(F.col("thermo")), _thermo_element)),
        ts=parse_wire_ts(F.when(is_plain, part(3, 5)).otherwise(ts_text)),
        froom=F.when(is_plain, part(7, 1)).otherwise(room),
        v1=F.when(is_plain & ~is_thermo, _plain_number(part(10, 8))).otherwise(number(measure)),
        v2=F.when(topic == HUMIDITY_TOPIC, F.when(is_plain, _plain_number(F.get(parts, F.lit(12)))).otherwise(number(ratio))),
        typed=F.when(is_plain, True).otherwise(typed),
    )
    # 3. Check the shape and build the readings.
    froom, ts, v1, v2, arr = (F.col(c) for c in ("froom", "ts", "v1", "v2", "arr"))
    shape_ok = F.when(is_thermo, arr.isNotNull() & F.forall(arr, _thermo_element_ok)).otherwise(
        ts.isNotNull() & froom.isNotNull() & F.col("typed")
    )
    flat_reading = F.array(
        _reading(
            F.lit(0),
            ts,
            froom,
            co2=F.when(topic == CO2_TOPIC, v1),
            humidity=F.when(topic == HUMIDITY_TOPIC, v1),
            humidity_ratio=v2,
            light_level=F.when(is_light, v1),
        )
    )
    thermo_readings_ = F.transform(
        arr,
        lambda e, i: _reading(
            i,
            e.getField("ts"),
            e.getField("room_id"),
            temperature_f=e.getField("temperature_f"),
        ),
    )
    trimmed = F.trim(text)
    reason = (
        F.when(F.col("site_id").isNull(), F.lit("unknown_key"))
        .when(text.isNull() | (trimmed == "") | (trimmed == "null"), F.lit("null_value"))
        .when(~topic.isin(*SENSOR_TOPICS), F.lit("bad_shape"))
        .when(F.coalesce(shape_ok, F.lit(False)), F.lit(None).cast("string"))
        .when(is_json(text), F.lit("bad_shape"))
        .otherwise(F.lit("bad_json"))
    )
    readings = F.when(is_thermo, thermo_readings_).otherwise(flat_reading)
    judged = _once(values, base, reason=reason, readings=readings)
    return judged.withColumn(
        "readings",
        F.when(F.col("reason").isNull(), F.col("readings")).cast(READINGS_DDL),
    )


READINGS_DDL = (
    "array<struct<element_no:int,timestamp:timestamp,room_id:string,co2:double,"
    "humidity:double,humidity_ratio:double,light_level:double,temperature_f:double>>"
)


def quarantine(decoded: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with the raw payload and one reason."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        F.col("key_text").alias("key"),
        "payload",
        "reason",
    )


def quarantine_columns(staged_quarantine: DataFrame) -> DataFrame:
    """The published quarantine columns of staged ``quarantine`` rows."""
    return staged_quarantine.select(
        "topic", "partition", "offset", F.col("key_text").alias("key"), "payload", "reason"
    )


def _explode_readings(decoded: DataFrame, topic: str) -> DataFrame:
    return decoded.where((F.col("topic") == topic) & F.col("reason").isNull()).select(
        "topic", "partition", "offset", "msg_ts", "site_id", F.inline("readings")
    )


def co2_readings(decoded: DataFrame) -> DataFrame:
    """One typed CO2 reading per valid carbonsense message."""
    return _explode_readings(decoded, CO2_TOPIC).select(
        "partition", "offset", "site_id", "timestamp", "room_id", "co2"
    )


def humidity_readings(decoded: DataFrame) -> DataFrame:
    """One typed humidity reading per valid moisturemate message."""
    return _explode_readings(decoded, HUMIDITY_TOPIC).select(
        "partition", "offset", "site_id", "timestamp", "room_id", "humidity", "humidity_ratio"
    )


def light_readings(decoded: DataFrame) -> DataFrame:
    """One flat light reading per valid luxmeter message (its first room key)."""
    return _explode_readings(decoded, LIGHT_TOPIC).select(
        "partition", "offset", "site_id", "timestamp", "room_id", "light_level"
    )


def thermo_arrays(decoded: DataFrame, rooms: DataFrame) -> DataFrame:
    """Well-formed thermostat messages with their controller, expected size n and verdict.

    The controller is the registry's controller of (site, first element's
    room); n counts the distinct rooms registered for that controller.
    ``kept`` is true when the first room is registered and the array holds
    exactly n elements; other arrays are dropped silently, not quarantined.
    """
    arrays = decoded.where(
        (F.col("topic") == THERMO_TOPIC) & F.col("reason").isNull()
    ).select(
        "topic",
        "partition",
        "offset",
        "msg_ts",
        "key_text",
        "site_id",
        "readings",
        F.size("readings").alias("array_size"),
        F.try_element_at("readings", F.lit(1)).getField("room_id").alias("first_room"),
    )
    ctrl = controller_sizes(rooms).select(
        "site_id",
        F.col("room_id").alias("first_room"),
        "controller",
        F.col("controller_n").alias("n"),
    )
    return arrays.join(ctrl, ["site_id", "first_room"], "left").withColumn(
        "kept", F.coalesce(F.col("array_size") == F.col("n"), F.lit(False))
    )


def thermo_readings(arrays: DataFrame) -> DataFrame:
    """One Fahrenheit reading per element of every kept thermostat array."""
    return arrays.where("kept").select(
        "partition",
        "offset",
        "site_id",
        F.inline("readings"),
    ).select(
        "partition",
        "offset",
        "element_no",
        "site_id",
        "timestamp",
        "room_id",
        "temperature_f",
    )


def valid_messages(decoded: DataFrame, rooms: DataFrame) -> DataFrame:
    """One row per usable message of the four feeds, with its readings array.

    Thermostat arrays are included only when kept (first room registered,
    one element per room of its controller). Columns: topic, partition,
    offset, msg_ts, key_text, site_id, readings.
    """
    is_thermo = F.col("topic") == THERMO_TOPIC
    valid = decoded.where(F.col("reason").isNull()).select(
        "topic",
        "partition",
        "offset",
        "msg_ts",
        "key_text",
        "site_id",
        "readings",
        # Only thermostat arrays look up their controller; other rows carry a null key.
        F.when(is_thermo, F.try_element_at("readings", F.lit(1)).getField("room_id")).alias(
            "first_room"
        ),
    )
    ctrl = controller_sizes(rooms).select(
        "site_id", F.col("room_id").alias("first_room"), F.col("controller_n").alias("n")
    )
    kept = ~is_thermo | F.coalesce(F.size("readings") == F.col("n"), F.lit(False))
    return (
        valid.join(ctrl, ["site_id", "first_room"], "left")
        .where(kept)
        .drop("first_room", "n")
    )


def feed_readings(decoded: DataFrame, rooms: DataFrame) -> DataFrame:
    """All readings of the four feeds in one long table.

    Columns: topic, partition, offset, msg_ts, site_id, element_no, timestamp,
    room_id and the five measure columns (null outside the reading's feed).
    Thermostat arrays are included only when kept. This is the single input
    of framing, so the log is scanned and parsed once per job.
    """
    return valid_messages(decoded, rooms).select(
        "topic", "partition", "offset", "msg_ts", "site_id", F.inline("readings")
    )


def staged_log(decoded: DataFrame, rooms: DataFrame) -> DataFrame:
    """The decoded log as one table of three kinds, for writing in a single pass.

    ``kind`` is ``reading`` (one row per reading of a usable message),
    ``quarantine`` (one row per undecodable message, with payload and reason)
    or ``dropped`` (one row per element of a well-formed thermostat array of
    the wrong size or with an unregistered first room; an empty array gives
    one row without a reading). Written partitioned by kind, one
    scan of the log feeds every downstream table.
    """
    is_thermo = F.col("topic") == THERMO_TOPIC
    first_room = F.when(
        is_thermo & F.col("reason").isNull(),
        F.try_element_at("readings", F.lit(1)).getField("room_id"),
    )
    ctrl = controller_sizes(rooms).select(
        "site_id", F.col("room_id").alias("first_room"), "controller", F.col("controller_n").alias("n")
    )
    joined = decoded.withColumn("first_room", first_room).join(
        ctrl, ["site_id", "first_room"], "left"
    )
    size_ok = F.coalesce(F.size("readings") == F.col("n"), F.lit(False))
    kind = (
        F.when(F.col("reason").isNotNull(), F.lit("quarantine"))
        .when(is_thermo & ~size_ok, F.lit("dropped"))
        .otherwise(F.lit("reading"))
    )
    return joined.withColumn("kind", kind).select(
        "kind",
        "topic",
        "partition",
        "offset",
        "msg_ts",
        "key_text",
        "site_id",
        F.when(F.col("kind") == "quarantine", F.col("payload")).alias("payload"),
        "reason",
        F.when(F.col("kind") == "dropped", F.size("readings")).alias("array_size"),
        "controller",
        F.col("n").alias("controller_n"),
        F.explode_outer(F.when(F.col("kind") != "quarantine", F.col("readings"))).alias("r"),
    ).select("*", "r.*").drop("r")


__all__ = [
    "READING_TYPE",
    "decode_messages",
    "quarantine",
    "co2_readings",
    "humidity_readings",
    "light_readings",
    "thermo_arrays",
    "thermo_readings",
    "feed_readings",
]
