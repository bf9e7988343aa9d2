import json
from decimal import Decimal

import pytest

from flowledger.errors import ContractError
from flowledger.operators import attributes
from flowledger.plans import silver
from flowledger.plans.drop import Drop
from flowledger.queries import dimensions, landing, sql
from flowledger.settings import Settings
from flowledger.sources.documents import COMPANIES, GROUPS, RATES, check_documents
from flowledger.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, run_sql
from tests.drops import (
    FIELD_ORDER,
    make_company,
    make_company_page,
    make_document_rows,
    make_rate_document,
    write_source_tables,
)

# Synthetic, deliberately malformed documents: text -> (status, declared_count, actual_count, count_matches).
PAGE_CASES = {
    '{"metadata": {"total": 2}, "records": [{}, null]}': ("accepted", 2, 2, True),
    '\n {"\\u006detadata": {"total": 3},\n "records": []} \n': (
        "accepted",
        3,
        0,
        False,
    ),
    '{"metadata": 0, "records": "none"}': ("accepted", None, 0, False),
    '{"metadata": {"total": 1, "total": 3}, "records": [7, "x", []]}': (
        "accepted",
        3,
        3,
        True,
    ),
    '{"metadata": {}, "records": null}': ("missing_keys", None, None, None),
    '{"Metadata": {}, "records": []}': ("missing_keys", None, None, None),
    "{}": ("missing_keys", None, None, None),
    **dict.fromkeys(
        [
            '{"metadata": {}, "records": [',
            '{"metadata": {}, "records": []} and more',
            '{"metadata": {}, "records": []}]',
            '{"metadata": {}, "records": []},{}',
            '{"metadata": {}, "records": []},"end"',
            '[{"metadata": {}, "records": []}]',
            "{'metadata': {}, 'records': []}",
            '{"metadata": NaN, "records": []}',
            "null",
            "",
        ],
        ("not_json", None, None, None),
    ),
}


def test_document_must_be_single_json_object_with_required_keys(frame):
    checked_df = check_documents(
        frame(enumerate(PAGE_CASES), "doc_id bigint, doc_text string"), COMPANIES
    )
    assert_same_rows(
        checked_df.select(
            "doc_id", "status", "declared_count", "actual_count", "count_matches"
        ),
        [(doc_id, *expected) for doc_id, expected in enumerate(PAGE_CASES.values())],
    )


def test_strict_mode_reports_missing_document_keys(spark, tmp_path):
    source_dir = write_source_tables(
        tmp_path, group_exports=make_document_rows('{"export": {}}')
    )
    with pytest.raises(ContractError, match="document 1 of group_exports lacks result"):
        landing.document_contract(spark, source_dir, Settings(strict=True))


def test_deduplication_keeps_latest_full_record_and_stores_rejects(spark, tmp_path):
    pages = make_document_rows(
        make_company_page(
            make_company("C1", "G1", "Old"),
            make_company("C2", "G1", footprint={"countriesOfOperation": []}),
        ),
        make_company_page(
            make_company("C1", "G2", "Newer"),
            {"dcId": "C1", "attributes": None},
            make_company(None, "G1"),
        ),
        "{",
    )
    result_df = dimensions.core_company(
        spark,
        write_source_tables(tmp_path / "in", company_exports=pages),
        tmp_path / "out",
    )
    assert_same_rows(
        result_df.select(
            "dc_id",
            "legal_name",
            "parent_group_id",
            "countries_of_operation",
            "attributes_json",
        ),
        [("C1", None, None, None, None), ("C2", "A company", "G1", "", None)],
    )
    warehouse = Warehouse(spark, tmp_path / "out")
    assert_same_rows(
        warehouse.read("core.company_set_aside").select(
            "doc_id", "record_no", "reason"
        ),
        [(1, 1, "superseded"), (2, 1, "superseded"), (2, 3, "missing_id")],
    )
    assert_same_rows(
        warehouse.read("core.company_rejected_document").select("doc_id", "reason"),
        [(3, "not_json")],
    )


def test_type_mismatch_nulls_only_affected_fields(spark, tmp_path):
    mistyped_company = make_company(
        "C1",
        "G1",
        "Kept",
        workforce={"headcount": "many", "headcountBasis": "guess"},
        financials=[1],
    )
    result_df = dimensions.core_company(
        spark,
        write_source_tables(
            tmp_path,
            company_exports=make_document_rows(make_company_page(7, mistyped_company)),
        ),
    )
    assert_same_rows(
        result_df.select(
            "legal_name", "headcount", "headcount_basis", "annual_revenue"
        ),
        [("Kept", None, "guess", None)],
    )


def test_150_mb_rate_document_is_fully_parsed(spark, tmp_path):
    points = [
        [index, 10**12 + index, 10**12 + index + 1, "0.5" + " " * 700]
        for index in range(205_000)
    ]
    text = make_rate_document({"EUR": points})
    assert len(text) > 150_000_000
    result_df = dimensions.core_exchange_rate(
        spark, write_source_tables(tmp_path, rate_exports=make_document_rows(text))
    )
    assert_same_rows(
        result_df.selectExpr("count(*)", "max(point_no)", "avg(rate)"),
        [(len(points), len(points), 0.5)],
    )


def test_long_strings_long_numbers_and_deep_nesting_are_valid(spark, tmp_path):
    nested_page = make_company_page(make_company("deep", "G1", extra="HERE")).replace(
        '"HERE"', "[" * 1100 + "]" * 1100
    )
    long_number_page = make_company_page(
        make_company("number", "G1", extra="HERE")
    ).replace('"HERE"', "1" * 2000)
    duplicate_key_page = make_company_page(
        make_company("twice", "G1", "Old", extra="HERE")
    ).replace('"extra": "HERE"', '"dcId": "last"')
    pages = make_document_rows(
        make_company_page(make_company("long", "G1", "n" * 21_000_000)),
        nested_page,
        long_number_page,
        duplicate_key_page,
    )
    original_conf = spark.conf.getAll
    records_df = Drop(
        spark, write_source_tables(tmp_path, company_exports=pages)
    ).records(COMPANIES)
    expected = [("long", 21_000_000), ("deep", 9), ("number", 9), ("last", 3)]
    assert_same_rows(records_df.selectExpr("dc_id", "length(legal_name)"), expected)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("series", "limit"),
    [
        ('{"EUR": ' + "[" * 1100 + "]" * 1100 + "}", "nested over"),
        ('{"' + "E" * 60_000 + '": {}}', "key of over"),
    ],
    ids=["deep", "long key"],
)
def test_exceeding_parser_limit_raises_instead_of_dropping_document(
    frame, series, limit
):
    text = '{"meta": {}, "rates": {"series": ' + series + "}}"
    with pytest.raises(Exception, match=f"document 1 of rate_exports .*{limit}"):
        check_documents(frame([(1, text)], "doc_id bigint, doc_text string"), RATES)


def test_rate_document_metadata_is_validated(spark, tmp_path):
    def make_document(series: str, **overrides) -> str:
        metadata = {
            "base": "GBP",
            "direction": "source_to_base",
            "tuple": {"fieldOrder": FIELD_ORDER},
        } | overrides
        return f'{{"meta": {json.dumps(metadata)}, "rates": {{"series": {series}}}}}'

    documents = [
        make_document('{"EUR": {}, "CHF": 5, "EUR": null}', currencyCount=2),
        make_document('{"EUR": {}}', currencyCount=2),
        make_document('{"\\u0047BP": {}}', currencyCount=1),
        make_document(
            "[]", currencyCount=0, tuple={"fieldOrder": ["rateStr", "validFromEpochMs"]}
        ),
        make_document("{}", currencyCount=0, base=None),
        '{"meta": {}}',
    ]
    result_df = landing.rate_metadata_check(
        spark,
        write_source_tables(tmp_path, rate_exports=make_document_rows(*documents)),
    )
    assert_same_rows(
        result_df.select("doc_id", *result_df.columns[-5:]),
        [
            (1, 2, True, False, "", True),
            (2, 1, False, False, "", False),
            (3, 1, True, True, "", False),
            (4, 0, True, False, "rateId|validTillEpochMs", False),
            (5, 0, True, False, "", False),
        ],
    )


def expected_attribute_cells(attributes_json: str | None) -> dict[str, tuple]:
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }

    def parse_number(literal: str):
        return int(float(literal)) if float(literal).is_integer() else float(literal)

    def to_cell(value) -> tuple:
        if value is None or isinstance(value, str):
            return json_types.get(type(value), "null"), value
        return json_types[type(value)], json.dumps(
            value, separators=(",", ":"), sort_keys=True, ensure_ascii=False
        )

    cells = {}
    for attribute in json.loads(attributes_json or "[]", parse_float=parse_number):
        if attribute and attribute.get("name") is not None:
            column, value = f"attr_{attribute['name']}", attribute.get("value")
            if isinstance(value, dict):
                cells |= {
                    f"{column}_{key}": to_cell(nested_value)
                    for key, nested_value in value.items()
                }
            else:
                cells[column] = to_cell(value)
    return cells


EDGE_CASE_ATTRIBUTES = {
    "scalar": [
        {"name": "x", "value": "12"},
        {"name": "n", "value": 12},
        {"name": "absent"},
    ],
    "object": [
        {
            "name": "x",
            "value": {"label": "L", "deep": {"b": [1, 2.5], "a": None}, "gone": None},
        }
    ],
    "repeated": [
        {"name": "x", "value": "first"},
        {"name": "x", "value": None},
        {"name": "x", "value": {}},
    ],
    "colliding": [
        {"name": "x_label", "value": "plain"},
        {"name": "x", "value": {"label": True}},
    ],
    "awkward names": [
        {"name": "X", "value": []},
        {"name": "a.b `c`", "value": "é😀"},
        {"name": "", "value": "{}"},
    ],
    "nameless": [{"value": 1}, {"name": None, "value": 2}, None],
    "empty": [],
    "null": None,
}


@pytest.fixture
def odd_groups(frame):
    rows = [
        (group_id, None if attrs is None else json.dumps(attrs))
        for group_id, attrs in EDGE_CASE_ATTRIBUTES.items()
    ]
    return rows, frame(rows, "group_id string, attributes_json string")


def test_edge_case_attributes_flatten_with_dict_semantics(odd_groups):
    rows, groups_df = odd_groups
    expected = [
        (group_id, column, *cell)
        for group_id, attributes_json in rows
        for column, cell in expected_attribute_cells(attributes_json).items()
    ]
    assert_same_rows(
        attributes.explode_attribute_cells(
            attributes.with_attribute_cells(groups_df), "group_id"
        ),
        expected,
    )


def test_numeric_attributes_preserve_full_precision(spark, tmp_path):
    digits = "1234567890" * 4 + "123"
    cases = {
        "1e400": ("number", "1" + "0" * 400),
        "-2.50E-400": ("number", "-0." + "0" * 399 + "25"),
        "-0e+999": ("number", "0"),
        "1.2345678901234567891e3": ("number", "1234.5678901234567891"),
        digits: ("number", digits),
        f"-0.{digits}00": ("number", f"-0.{digits}"),
        "1E1000000": ("number", "1" + "0" * 1_000_000),
        "-0.0E99999999999": ("number", "0"),
        f'[7,1.5e1,{{"n":{digits}}},true]': ("array", f'[7,15,{{"n":{digits}}},true]'),
        '"1e400"': ("string", "1e400"),
        r'"say \": 1e400, \\"': ("string", 'say ": 1e400, \\'),
    }
    attributes_json = (
        "["
        + ", ".join(
            f'{{"name": "{name}", "value": {value}}}'
            for name, value in enumerate(cases)
        )
        + "]"
    )
    page = f'{{"metadata": {{}}, "records": [7, {{"dcId": "C1", "attributes": {attributes_json}}}, {{"dcId": "C2"}}]}}'
    source_dir = write_source_tables(
        tmp_path,
        company_exports=make_document_rows(page),
        group_exports=make_document_rows(),
    )
    cells_df = dimensions.shape_attributes(spark, source_dir).select(
        "column_name", "value_kind", "value_text"
    )
    assert_same_rows(
        cells_df, [(f"attr_{name}", *cell) for name, cell in enumerate(cases.values())]
    )
    json_by_id = dict(
        dimensions.core_company(spark, source_dir)
        .select("dc_id", "attributes_json")
        .collect()
    )
    assert json.loads(json_by_id["C1"], parse_float=Decimal) == json.loads(
        attributes_json, parse_float=Decimal
    )
    assert json_by_id["C2"] is None


def test_wide_table_has_one_column_per_attribute(spark, odd_groups):
    rows, groups_df = odd_groups
    warehouse = Warehouse(spark)
    silver.write_wide_dimension(warehouse, GROUPS, groups_df)
    rows_by_id = {
        row.group_id: row.asDict()
        for row in warehouse.read("shape.corporate_group").collect()
    }
    for group_id, attributes_json in rows:
        del rows_by_id[group_id]["group_id"]
        non_null_values = {
            name.rstrip("~"): text
            for name, text in rows_by_id[group_id].items()
            if text is not None
        }
        assert non_null_values == {
            column: text
            for column, (_, text) in expected_attribute_cells(attributes_json).items()
            if text is not None
        }


def test_wide_table_supports_thousands_of_attribute_columns(spark, frame):
    attributes_json = json.dumps(
        [{"name": f"n{index}", "value": index} for index in range(5001)]
    )
    warehouse = Warehouse(spark)
    silver.write_wide_dimension(
        warehouse,
        GROUPS,
        frame([("G1", attributes_json)], "group_id string, attributes_json string"),
    )
    wide_df = warehouse.read(GROUPS.wide_table)
    assert len(wide_df.columns) == 1 + 5001
    assert_same_rows(wide_df.select("attr_n0", "attr_n5000"), [("0", "5000")])


@pytest.fixture(scope="module")
def exported_entities(medium_tables):
    return [
        (
            export.entity_kind,
            row[export.key],
            row[export.name],
            expected_attribute_cells(row["attributes_json"]),
        )
        for export in (COMPANIES, GROUPS)
        for row in run_sql(medium_tables, sql.statement(f"core_{export.dimension}"))
    ]


def test_attribute_cells_match_exports(spark, medium_tables, exported_entities):
    expected = [
        (kind, entity_id, column, *cell)
        for kind, entity_id, _, cells in exported_entities
        for column, cell in cells.items()
    ]
    assert_same_rows(dimensions.shape_attributes(spark, medium_tables), expected)


def test_attribute_columns_match_exports(spark, medium_tables, exported_entities):
    expected = [
        (
            kind,
            entity_id,
            name,
            *(
                cells.get(column, (None, None))[1]
                for column in dimensions.STANDARD_ATTRIBUTES
            ),
        )
        for kind, entity_id, name, cells in exported_entities
    ]
    assert_same_rows(dimensions.shape_entity_columns(spark, medium_tables), expected)
