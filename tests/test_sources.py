"""Tests for XML validation, declarative layouts and reading XML files from folders."""

import random

import pytest
from pyspark.sql.functions import expr
from flowatlas.plans import collection
from flowatlas.sources import dialect_a, dialect_b, documents, folder
from flowatlas.sources.layout import (
    TaggedElementArray,
    IntegerAttribute,
    ElementArray,
    ElementStruct,
    TextAttribute,
    get_node_paths,
)
from flowatlas.sources.tables import read_table
from tests.documents import (
    element,
    export_a,
    mapping_a,
    make_input_df,
    workflow,
    write_tables,
)
from tests.model import deliveries as model
from tests.model.corpus import parse_xml
from tests.rows import assert_rows_equal, collect_tuples

VALID_EXPORT = export_a(mapping_a("sq tgt"))
DEEPLY_NESTED_XML = "<a>" * 5000 + "</a>" * 5000
XML_BOMB_ENTITIES = "".join(
    f'<!ENTITY e{level + 1} "{f"&e{level};" * 10}">' for level in range(9)
)

# Well-formed exports that contain mapping ``m`` but that Spark's built-in XML parser cannot read.
EDGE_CASE_EXPORTS = {
    "deep": VALID_EXPORT.replace("</FOLDER>", f"{DEEPLY_NESTED_XML}</FOLDER>"),
    "many attributes": export_a(
        element("MAPPING", NAME="m", **{f"a{i}": "" for i in range(1500)})
    ),
    "long attributes": export_a(
        element("MAPPING", NAME="m", **{f"a{i}": "x" * 15_000 for i in range(40)})
    ),
    "entity": '<!DOCTYPE POWERMART [<!ENTITY own "m">]>'
    + VALID_EXPORT.replace('"m"', '"&own;"'),
    "default": '<!DOCTYPE POWERMART [<!ATTLIST MAPPING NAME CDATA "m">]>'
    + export_a("<MAPPING/>"),
    "version 1.1": '<?xml version="1.1"?>'
    + export_a('<MAPPING\x85NAME="m" NOTE="&#1;"/>'),
}

# Synthetic test data: valid and deliberately corrupted variants of one export, keyed by expected status.
EXPORTS_BY_STATUS = {
    "sound": [
        VALID_EXPORT,
        "<POWERMART/>",
        f"\N{BYTE ORDER MARK}<?xml version='1.0'?>\r\n{VALID_EXPORT}\r\n",
        f"<!-- <html> --><?style <b> ?>{VALID_EXPORT}<!-- end --><?done?>",
        f'<!DOCTYPE POWERMART SYSTEM "file:///no/such>.dtd">{VALID_EXPORT}',
        f"<!DOCTYPE POWERMART [<!-- it's ]> --><!ELEMENT POWERMART ANY>]>{VALID_EXPORT}",
        '<p:POWERMART xmlns:p="urn:p"><![CDATA[</p:POWERMART>]]></p:POWERMART>',
        "<!-- -->" * 20_000 + VALID_EXPORT,
        VALID_EXPORT + " " * 70,
        *EDGE_CASE_EXPORTS.values(),
    ],
    "empty": [None, "", " \t\r\n"],
    "malformed": [
        "export failed",
        "\N{NO-BREAK SPACE}",
        "<!-- only a comment -->",
        VALID_EXPORT[:-1],
        VALID_EXPORT + "x",
        VALID_EXPORT + VALID_EXPORT,
        VALID_EXPORT + "<other/>",
        VALID_EXPORT + "</POWERMART>",
        VALID_EXPORT + "<!-- unclosed",
        VALID_EXPORT + "&#32;",
        VALID_EXPORT + "&#32;" + " " * 70,
        VALID_EXPORT + "&#32;<!-- end -->",
        VALID_EXPORT + "</flowatlas.envelope><a>",
        VALID_EXPORT.replace('"m"', '"\uffff"'),
        VALID_EXPORT.replace('"m"', '"&#xFFFF;"'),
        VALID_EXPORT.replace('"m"', '"&#1;"'),
        f"<!-- a -- b -->{VALID_EXPORT}",
        f"<!-- \x01 -->{VALID_EXPORT}",
        f"\x0b{VALID_EXPORT}",
        f'<?xml version="1.0" encoding="?"?>{VALID_EXPORT}',
        f'<!DOCTYPE POWERMART [<!ENTITY e0 "ha">{XML_BOMB_ENTITIES}]><POWERMART>&e9;</POWERMART>',
        VALID_EXPORT + "<![CDATA[ ]]>",
        "x" + VALID_EXPORT,
        " <?xml version='1.0'?>" + VALID_EXPORT,
        VALID_EXPORT.replace('"m"', '"a & b"'),
        VALID_EXPORT.replace("</FOLDER>", "<unread a='1' a='2'/></FOLDER>"),
        VALID_EXPORT.replace("</MAPPING></FOLDER>", "</FOLDER></MAPPING>"),
        '<!DOCTYPE POWERMART [<!ENTITY secret SYSTEM "file:///etc/hostname">]><POWERMART>&secret;</POWERMART>',
        '<!DOCTYPE POWERMART SYSTEM "export.dtd"><POWERMART NAME="&unknown;"/>',
        "<html><p></html>",
    ],
    "wrong_root": [
        "<html><POWERMART/></html>",
        "<IMX/>",
        VALID_EXPORT.lower(),
        "<POWERMART2/>",
        DEEPLY_NESTED_XML,
    ],
}


@pytest.mark.parametrize("status", EXPORTS_BY_STATUS)
def test_parse_assigns_expected_status(spark, status):
    parsed_df = dialect_a.parse(
        make_input_df(spark, "exports_a", *EXPORTS_BY_STATUS[status]), parts=()
    )
    assert [row.xml for row in parsed_df.collect() if row.status != status] == []


def test_status_of_fuzzed_files_matches_reference_parser(spark, sample):
    rng = random.Random(5)
    # Strip the DOCTYPE declaration; otherwise the reference parser silently drops unknown entities.
    originals = sorted(
        (file.xml[file.xml.index("<POWERMART") :] for file in sample.sound("A")),
        key=len,
    )[:30]
    # Synthetic fragments used to corrupt the samples. Some mutations may still produce valid XML.
    fragments = [
        "",
        *'<>/&"= x\0',
        "]]>",
        "--",
        "<a>",
        "</a>",
        "<a/>",
        "&#0;",
        "&#xD800;",
    ]
    fragments += [
        *"\ufffe😀é×\x0b:",
        "&#xFFFE;",
        "&nbsp;",
        "<!--",
        "<?xml?>",
        "<?a?>",
        "<![CDATA[]]>",
    ]
    fuzzed_texts = []
    for xml in rng.choices(originals, k=3000):
        start = rng.randrange(len(xml))
        fuzzed_texts.append(
            xml[:start]
            + rng.choice(fragments)
            + xml[start + rng.choice([0, 0, 1, 40]) :]
        )

    def get_expected_status(root):
        return (
            "malformed"
            if root is None
            else "sound" if root.tag == "POWERMART" else "wrong_root"
        )

    expected = [(get_expected_status(parse_xml(xml)),) for xml in fuzzed_texts]
    for parts in (None, ()):
        assert (
            collect_tuples(
                dialect_a.parse(
                    make_input_df(spark, "exports_a", *fuzzed_texts), parts
                ),
                "status",
            )
            == expected
        )


def test_invalid_files_are_skipped_without_affecting_valid_files(spark):
    exports_df = make_input_df(
        spark,
        "exports_a",
        VALID_EXPORT,
        *EXPORTS_BY_STATUS["malformed"],
        *EXPORTS_BY_STATUS["wrong_root"],
        *EXPORTS_BY_STATUS["empty"],
    )
    assert collect_tuples(
        dialect_a.mappings(exports_df), "export_id", "mapping_name"
    ) == [(1, "m")]


def test_extracts_mappings_from_edge_case_exports(spark):
    mappings_df = dialect_a.mappings(
        make_input_df(spark, "exports_a", *EDGE_CASE_EXPORTS.values())
    )
    assert collect_tuples(mappings_df, "mapping_name") == [("m",)] * len(
        EDGE_CASE_EXPORTS
    )


@pytest.mark.parametrize(
    ("dialect", "name"), [(dialect_a, "exports_a"), (dialect_b, "exports_b")]
)
@pytest.mark.parametrize("tables", ["dirty", "sample"])
def test_fallback_parser_matches_spark_parser(spark, request, tables, dialect, name):
    files_df = read_table(spark, request.getfixturevalue(tables).path, name)
    fallback_df = files_df.withColumn("xml", expr("xml || '<?made-unusual?>'"))
    assert (
        dialect.mappings(fallback_df).collect() == dialect.mappings(files_df).collect()
    )


def test_attribute_values_are_preserved(spark):
    names = [
        "T1",
        "01",
        " padded ",
        "",
        None,
        "null",
        'a\r\n\t"\\<&',
        "名😀",
        "x" * 2_000_000,
    ]
    exports_df = make_input_df(
        spark, "exports_a", export_a(*(element("MAPPING", NAME=name) for name in names))
    )
    assert [
        name
        for _, name in collect_tuples(
            dialect_a.mappings(exports_df), "mapping_no", "mapping_name"
        )
    ] == names


def test_very_long_values_are_unescaped_and_validated(spark):
    expression = " 'é😀' &amp;&#10;\r\n&lt;>=" * 100_000
    xml = export_a(f'<MAPPING NAME="{expression}" NOTE=\'{"x" * 600_000}\'/>')
    scanned_df = dialect_a.scan(
        make_input_df(spark, "exports_a", xml, xml.replace("&lt;", "& ", 1)), parts=()
    )
    expected = parse_xml(xml).find(".//MAPPING").get("NAME")
    assert collect_tuples(scanned_df, "status", "mapping_name") == [
        ("sound", expected),
        ("malformed", None),
    ]


def test_layout_schema_is_consistent_for_zero_one_and_many_children(spark):
    item_layout = {"size": IntegerAttribute("n")}
    layout = {
        "title": TextAttribute("text", "head/title"),
        "first": ElementStruct("list/item", item_layout),
        "items": ElementArray("list/item", item_layout),
        "marks": TaggedElementArray(
            {
                "bold": ElementArray("b", item_layout),
                "italic": ElementArray("i", item_layout),
            }
        ),
    }
    xml_texts = [
        "<page/>",
        '<page><list><item n=" 1"/></list></page>',
        '<page><head><title text="t"/></head><list/><list><item n="-2"/><item n="3"/></list><i n="4"/><b/></page>',
    ]
    parsed_df = documents.parse(
        make_input_df(spark, "exports_b", *xml_texts),
        documents.DocumentKind("page", layout),
    )
    assert collect_tuples(
        parsed_df, "title", "first.size", "items.size", "marks.family"
    ) == [
        (None, None, [], []),
        (None, None, [None], []),
        ("t", -2, [-2, 3], ["bold", "italic"]),
    ]
    assert {"page", "page/head", "page/head/title/@text", "page/i/@n"} < set(
        get_node_paths(layout, "page")
    )


def test_layout_is_pruned_to_requested_parts():
    document_kind = dialect_b.EXPORT.only(
        ["mappings", "transformations", "interfaces", "Router"]
    )
    node_names = {
        path.rpartition("/")[2]
        for path in get_node_paths(document_kind.layout, document_kind.root)
    }
    assert "RouterDataInterface" in node_names
    assert not node_names & {
        "RouterField",
        "JoinerDataInterface",
        "Instance",
        "anonymousDso",
    }


def test_unknown_part_raises_value_error():
    with pytest.raises(ValueError, match="conectors"):
        dialect_a.EXPORT.only(["conectors"])


def test_mapping_inherits_root_transformations_only_when_its_list_is_missing(spark):
    root_transformations = element(
        "transformations/AbstractTransformation", name="shared"
    )
    xml = element(
        "IMX",
        element("Mapping"),
        element("Mapping/transformations"),
        root_transformations,
    )
    mappings_df = dialect_b.mappings(make_input_df(spark, "exports_b", xml))
    assert collect_tuples(mappings_df, "mapping_no", "transformations.name") == [
        (1, ["shared"]),
        (2, []),
    ]


def test_parsing_is_case_sensitive_with_default_session_config(spark, settings):
    settings({"spark.sql.caseSensitive": "false"})
    xml = export_a(element("mapping", NAME="other"), element("MAPPING", name="other"))
    assert collect_tuples(
        dialect_a.mappings(make_input_df(spark, "exports_a", xml)), "mapping_name"
    ) == [(None,)]


def test_large_reusable_transformation_is_not_duplicated_within_file(spark):
    ports = (
        element("TRANSFORMFIELD", NAME=f"p{i}", EXPRESSION="x" * 1000)
        for i in range(2000)
    )
    referencing_mapping = element(
        "MAPPING/INSTANCE", NAME="own", REUSABLE="YES", TRANSFORMATION_NAME="shared"
    )
    xml = export_a(
        element("TRANSFORMATION", *ports, NAME="shared"), referencing_mapping * 1500
    )
    mappings_df = dialect_a.mappings(
        make_input_df(spark, "exports_a", xml), ["transformations", "ports"]
    )
    assert collect_tuples(
        mappings_df.selectExpr("sum(size(transformations[0].ports))")
    ) == [(1500 * 2000,)]


def test_elements_are_found_in_mapplets_worklets_and_unknown_wrappers(spark, tmp_path):
    transformation = element(
        "p:TRANSFORMATION",
        element("INSTANCE", NAME="i"),
        element("instance"),
        NAME="t",
        TYPE="Filter",
    )
    mapplet = element(
        "MAPPLET",
        element("odd/deeper", transformation),
        "<!-- <CONNECTOR/> -->",
        NAME="part",
    )
    connection_refs = element("CONNECTIONREFERENCE", CONNECTIONNAME="dwh") + element(
        "CONNECTIONREFERENCE", CONNECTIONSUBTYPE="x"
    )
    worklet = element(
        "POWERMART/WORKLET",
        element("SESSION/SESSIONEXTENSION", connection_refs, SINSTANCENAME="tgt"),
        NAME="w",
    )
    write_tables(
        tmp_path,
        exports_a=[export_a(mapplet), mapplet],
        workflow_exports=[worklet, worklet[:-1]],
    )
    elements_df = collection.elements_at_any_depth(spark, str(tmp_path))
    assert collect_tuples(
        elements_df,
        "owner_element",
        "owner_name",
        "object_name",
        "connection_name",
        "connection_subtype",
    ) == [
        ("MAPPLET", "part", "t", None, None),
        ("MAPPLET", "part", "i", None, None),
        ("WORKLET", "w", "tgt", "dwh", None),
    ]


def test_keyword_prefilter_keeps_all_potential_matches(spark):
    xml_texts = [
        '<a t="Sorter"/>',
        '<a t="&#83;orter"/>',
        '<a t="Sor&#x074;er"/>',
        '<a t="Filter&#10;&#233;"/>',
        None,
    ]
    xml_texts.append('<!DOCTYPE a [<!ENTITY e "ter">]><a t="Sor&e;"/>')
    filtered_df = documents.filter_by_keywords(
        make_input_df(spark, "exports_a", *xml_texts), "Sorter"
    )
    assert collect_tuples(filtered_df, "export_id") == [(1,), (2,), (3,), (6,)]


@pytest.mark.parametrize("tables", ["dirty", "sample"])
def test_lists_mappings_per_file_in_mixed_dialect_folder(
    spark, request, tmp_path, tables
):
    corpus = request.getfixturevalue(tables)
    for file in corpus.exports:
        if file.xml is not None:
            (tmp_path / model.file_name(file)).write_bytes(file.xml.encode())
    assert_rows_equal(
        folder.list_mappings(folder.read_files(spark, str(tmp_path))),
        model.mappings_in_folder(corpus),
    )


def test_small_files_are_packed_into_few_partitions(spark, settings, tmp_path):
    for i in range(2000):
        (tmp_path / f"{i}.xml").write_text(VALID_EXPORT)
    settings({"spark.sql.files.openCostInBytes": "4m"})
    assert folder.read_files(spark, str(tmp_path)).rdd.getNumPartitions() > 60
    spark.conf.unset("spark.sql.files.openCostInBytes")
    files_df = folder.read_files(spark, str(tmp_path))
    assert files_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert folder.list_mappings(files_df).count() == 2000


def test_files_are_decoded_using_declared_encoding(spark, tmp_path):
    xml = export_a(mapping_a(name="größe"))
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "utf 8.XML").write_bytes(xml.encode())
    (tmp_path / "latin.xml").write_bytes(
        f'<?xml version="1.0" encoding="iso-8859-1"?>{xml}'.encode("latin-1")
    )
    cp1252_xml = f"<?xml version='1.0' encoding='Windows-1252'?>{export_a(mapping_a(name='€ œ'))}"
    (tmp_path / "windows.xml").write_bytes(cp1252_xml.encode("cp1252"))
    (tmp_path / "recoded.xml").write_bytes(cp1252_xml.encode())
    (tmp_path / "undeclared.xml").write_bytes(xml.encode("latin-1"))
    (tmp_path / "notes.txt").write_bytes(xml.encode())
    mappings_df = folder.list_mappings(folder.read_files(spark, str(tmp_path)))
    expected_names = {
        "utf 8.XML": "größe",
        "latin.xml": "größe",
        "windows.xml": "€ œ",
        "recoded.xml": "€ œ",
    }
    assert_rows_equal(
        collect_tuples(mappings_df, "file_name", "mapping_name"), expected_names.items()
    )


def test_workflows_in_folder_match_exports_by_file_name(spark, tmp_path):
    for path, xml in {
        "in/one.xml": VALID_EXPORT,
        "in/two.xml": VALID_EXPORT,
        "flows/one.xml": workflow(),
    }.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(xml)
    for workflows_path, expected_matches in (("flows", 1), ("flows/one.xml", 2)):
        exports_df, workflows_df = folder.read_with_workflows(
            spark, f"{tmp_path}/in", f"{tmp_path}/{workflows_path}"
        )
        assert exports_df.join(workflows_df, "workflow_id").count() == expected_matches
