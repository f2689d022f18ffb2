"""Tests for column type inference on synthetic records."""

from __future__ import annotations

import json
from dataclasses import replace
from decimal import Decimal

from pyspark.sql.functions import struct, to_json

from kitwatch.functions.json_kinds import JsonKind, infer_json_kind
from kitwatch.functions.text import MISSING_MARKERS
from kitwatch.jobs import consolidation
from kitwatch.operators.inference import (
    FIELD_NAME,
    MAX_STRUCT_FIELDS,
    with_inferred_types,
)
from kitwatch.plans.panel import PANEL_SETTINGS
from kitwatch.schemas import TEXT, build_schema
from tests.support import apply, export_row, create_df, january, rows

LONG_FRACTION = "0." + "1234567890" * 5
WIDE = str(2**53 + 1)
MANY_NAMES = json.dumps(
    {f"id{number}": number for number in range(MAX_STRUCT_FIELDS + 1)}
)

# Field name -> (JSON values, expected column type, expected kind, non-null leaf value count).
FIELDS = {
    "whole": (["1", "-0", str(2**63 - 1), "null"], "bigint", "integer", 3),
    "widened": (["1", "2.50", "1e3", str(10**22)], "double", "number", 4),
    "wide and not whole": ([WIDE, "0.5"], "string", "text", 2),
    "too exact": ([LONG_FRACTION, "1e400"], "string", "text", 2),
    "changed": (["7", '"7"', '{"a":[1.10]}', "true"], "string", "text", 4),
    "flag": (["true", "false"], "boolean", "boolean", 2),
    "Flag": (['""', '"null"', r'"\u0001\"é\\"'], "string", "text", 3),
    "": (["null"], "string", "text", 0),
    "series": (
        ['{"0":60,"15":61,"30":null}', '{"x":1}', "{}"],
        "map<string,bigint>",
        "object",
        3,
    ),
    "dirty series": (
        ['{"1":6,"2":"n/a","3":7,"4":[1]}'],
        "map<string,variant>",
        "object",
        4,
    ),
    "by id": ([MANY_NAMES], "map<string,bigint>", "object", MAX_STRUCT_FIELDS + 1),
    "by case": (['{"a":1.5,"A":2}'], "map<string,double>", "object", 2),
    "hollow": (["{}"], "map<string,string>", "object", 0),
    "no items": (["[]", "[null]"], "array<string>", "array", 0),
    "a.b`c": (
        ['{"on":true,"p":[{"s":"x:,","t":1}]}', '{"p":[{"t":0.5},null]}'],
        "struct<on:boolean,p:array<struct<s:string,t:double>>>",
        "object",
        4,
    ),
    "digits": (
        [f'{{"d":0.30000000000000004,"n":[{LONG_FRACTION},2.5],"w":{2**63 - 1}}}'],
        "struct<d:double,n:array<variant>,w:bigint>",
        "object",
        4,
    ),
    "deep": (
        ["[" * 9 + "1,2" + "]" * 9],
        "array<" * 7 + "variant" + ">" * 7,
        "array",
        2,
    ),
}


def reference_kind(literal: str) -> JsonKind:
    fits_double = Decimal(repr(float(literal))) == Decimal(literal)
    if literal.lstrip("-").isdigit() and -(2**63) <= int(literal) < 2**63:
        return JsonKind.INTEGER if fits_double else JsonKind.WIDE_INTEGER
    return JsonKind.FRACTION if fits_double else JsonKind.LONG_NUMBER


def leaves(value: object, path: tuple = ()) -> dict[tuple, object]:
    """Return non-null leaf values by path, converting the ``LONG_FRACTION`` string to a Decimal."""
    if isinstance(value, (dict, list)):
        children = value.items() if isinstance(value, dict) else enumerate(value)
        return {
            leaf_path: leaf
            for key, child in children
            for leaf_path, leaf in leaves(child, (*path, key)).items()
        }
    return (
        {}
        if value is None
        else {path: Decimal(value) if value == LONG_FRACTION else value}
    )


def test_infer_json_kind_detects_precision_loss_as_double(spark):
    limits = [sign * 2**bits for sign in (1, -1) for bits in (53, 63)]
    numbers = [str(limit + step) for limit in limits for step in (-1, 0, 1)]
    numbers += [
        "0",
        "-0.0",
        "0e999",
        "60.0",
        "2e23",
        "1E+22",
        "1e308",
        "1e309",
        "1e-400",
        "0.1",
    ]
    numbers += ["0.30000000000000004", "0.30000000000000005", "1.7976931348623157e308"]
    numbers += ["1." + "0" * 40, LONG_FRACTION, "1" * 45, "1234567.123456789"]
    assert dict(zip(numbers, apply(spark, infer_json_kind, numbers))) == {
        n: reference_kind(n) for n in numbers
    }


def test_typed_snapshots_use_narrowest_lossless_types(make_study):
    records = [
        {
            "row": str(row),
            **{
                n: values[row]
                for n, (values, *_) in FIELDS.items()
                if row < len(values)
            },
        }
        for row in range(4)
    ]
    serialized_fields = (
        ",".join(f"{json.dumps(k)}:{v}" for k, v in record.items())
        for record in records
    )
    body = (
        "[" + ",".join(f'{{{text},"file_name":1}}' for text in serialized_fields) + "]"
    )
    settings = replace(PANEL_SETTINGS, export_types=("stress", "sleep"))
    study = make_study(settings, export_files=[export_row(january(23), body, "stress")])
    consolidation.publish_typed_exports(study)

    snapshot_df = (
        study.outputs.typed_snapshots("stress")
        .read(PANEL_SETTINGS.run_date)
        .orderBy("row")
    )
    names = [column.metadata.get(FIELD_NAME) for column in snapshot_df.schema]
    types = {
        name: column.dataType.simpleString()
        for name, column in zip(names, snapshot_df.schema)
    }
    assert {name: types[name] for name in FIELDS} == {
        name: spec[1] for name, spec in FIELDS.items()
    }
    assert snapshot_df.columns[-2:] == ["file_name", "file_date"]

    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    for record, (text,) in zip(
        records, snapshot_df.select(row_json).collect(), strict=True
    ):
        actual = dict(zip(names, json.loads(text, parse_float=Decimal).values()))
        for name, raw_json in record.items():
            value = json.loads(raw_json, parse_float=Decimal)
            is_stored_as_json = types[name] == "string" and not isinstance(
                value, (str, type(None))
            )
            assert leaves(actual[name]) == leaves(
                raw_json if is_stored_as_json else value
            ), name

    field_stats = {
        row.field: row for row in consolidation.describe_typed_exports(study).collect()
    }
    assert field_stats.pop("row")[2:] == ("integer", 4, 4, 4, 3, None)
    assert {n: (row.kind, row.leaf_values) for n, row in field_stats.items()} == {
        name: spec[2:] for name, spec in FIELDS.items()
    }
    assert (field_stats["whole"].max_integer, field_stats["widened"].max_number) == (
        2**63 - 1,
        1e22,
    )
    assert (
        study.outputs.typed_snapshots("sleep").read(PANEL_SETTINGS.run_date).collect()
        == []
    )


def test_string_column_inference_preserves_leading_zeros_in_ids(spark):
    schema = build_schema(
        **dict.fromkeys(["id", "count", "mean", "on", "series", "name", "cut"], TEXT)
    )
    raw_rows = [
        ("007", "-12345678901", "240.0", "true", '{"15": 60, "30": 61}', "None", "[1]"),
        ("8", "nan", "1", None, "nan", "x", "[1"),
    ]
    typed_df = with_inferred_types(
        create_df(spark, schema, raw_rows), missing=MISSING_MARKERS
    )
    assert rows(typed_df) == [
        ("007", -12345678901, 240.0, True, {"15": 60, "30": 61}, "None", "[1]"),
        ("8", None, 1.0, None, None, "x", "[1"),
    ]
    assert (
        dict(with_inferred_types(create_df(spark, schema, [])).dtypes)["count"]
        == "string"
    )
