"""Compare the upload parsers with Python's parsers on synthetic adversarial input."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colophon.sinks.sheets import read_sheets, write_sheets
from colophon.sources.intake import FORMS, MANIFESTS, TOCS
from colophon.sources.toc import read_toc_files
from colophon.sources.uploads import read_files
from tests import plain
from tests.support import (
    assert_same_rows,
    author,
    make_df,
    paper,
    collect_rows,
    read_sheet_rows,
    build_toc_xml,
    make_upload,
)

TITLE_TEMPLATE = "<r><paper><paper_title>{}</paper_title></paper></r>"
AUTHOR_XML = "<author><first_name>A</first_name></author>"
DOCUMENTS = [
    *map(
        TITLE_TEMPLATE.format,
        ["", " ", "\n\t", " a ", "a\r\nb", "a&#13;&#x1F600;", "NA", "null", "007"],
    ),
    *map(
        TITLE_TEMPLATE.format,
        ["<![CDATA[]]>", "<![CDATA[ </r> ]]>b", "a<!-- c -->b", " <!-- c --> "],
    ),
    *map(
        TITLE_TEMPLATE.format,
        ["a<?x y?>b", "&lt;b&gt;", "&nbsp;", "&#0;", "\x01", "a]]>", "x" * 200_000],
    ),
    *[
        "<r/>",
        "<r></r> \n<!-- c --><?x?>",
        "<r/>x",
        "<r/><r/>",
        "x<r/>",
        "<r>x</r>",
        "<paper/>",
    ],
    " <?xml version='1.0'?><r/>",
    *["<r><paper/><paper> </paper><paper>x</paper></r>", "<r>x<paper/>y</r>"],
    *["<r a='>'><x><paper/></x></r >", "<r a='1' a='2'/>", "<r><x></y></r>"],
    *["<!DOCTYPE r><r><paper/></r>", "<r><paper/></R>", "<r><paper/></r><!-- -- -->"],
    "<r><paper/><x/><paper><authors/><authors> </authors></paper></r>",
    f"<r><paper><authors>{AUTHOR_XML}<author/><author> </author>{AUTHOR_XML}</authors></paper></r>",
    f"<r><paper><authors>{AUTHOR_XML}</authors><paper_type a='1'>T</paper_type><authors/></paper></r>",
    f"<r><paper><authors>x{AUTHOR_XML}</authors><paper_title a='1'/></paper></r>",
    "<?xml version='1.0' encoding='UTF-8'?>\r\n<r><paper/></r>",
    *["<r><Paper/></r>", "<r><x:y/></r>", "<r><r></r><paper/></r>"],
    "<r><paper><paper_title>Real</paper_title><Paper_Title>Other</Paper_Title></paper></r>",
    f'<!DOCTYPE r [<!ENTITY own "text">]>{TITLE_TEMPLATE.format("&own;")}',
]


def parse(spark, file_format, contents):
    uploads = [
        make_upload(file_id, "file", content)
        for file_id, content in enumerate(contents)
    ]
    parsed = file_format.parse(make_df(spark, "source_files", uploads))
    records_by_file = {
        file_id: [] for (file_id,) in collect_rows(parsed.readable, "file_id")
    }
    record_col = F.struct(*StructType.fromDDL(file_format.schema).names)
    for file_id, values in collect_rows(
        parsed.records.orderBy(file_format.position).select("file_id", record_col)
    ):
        records_by_file[file_id].append(values)
    return [records_by_file.get(file_id) for file_id in range(len(contents))]


def generate_random_texts(fragments, longest):
    rng = Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(longest))) for _ in range(3000)
    ]


def test_xml_parser_matches_reference(spark):
    def extract_fields(papers):
        return papers and [
            (p["paper_type"], p["paper_title"], plain.get_authors(p)) for p in papers
        ]

    parsed = dict(zip(DOCUMENTS, map(extract_fields, parse(spark, TOCS, DOCUMENTS))))
    assert parsed == {
        document: extract_fields(plain.read_toc(document)) for document in DOCUMENTS
    }


def test_markup_in_leaf_element_does_not_affect_other_fields(spark):
    titles = [
        "a <i>b</i> c",
        "<i>b</i>",
        "<i/>",
        " <i>b</i><i/>",
        "</paper_title><paper_title>",
    ]
    template = build_toc_xml(
        paper(1, "%", author("Ann")), paper(2, "Next", author("Kai"))
    )
    for first, second in parse(
        spark, TOCS, [template.replace("%", title) for title in titles]
    ):
        assert (plain.get_authors(first)[0]["first_name"], second["paper_title"]) == (
            "Ann",
            "Next",
        )


def test_tags_are_case_sensitive_and_only_malformed_xml_is_rejected(spark):
    wrong_case, unbound_prefix, nested_root = parse(
        spark, TOCS, ["<r><Paper/></r>", "<r><x:y/></r>", "<r><r></r></r>"]
    )
    assert (wrong_case, unbound_prefix, nested_root) == ([], None, [])


def test_csv_parser_matches_reference(spark):
    bodies = generate_random_texts(
        [*'"",,,a \\\n\x00$', "\r\n", "NA", '""'], longest=16
    )
    texts = ["1,2,3,4,5,6\n" + body for body in [*bodies, '"' + 'a""\n' * 30_000 + '"']]
    assert parse(spark, FORMS, texts) == list(map(plain.read_form, texts))


def test_sheet_round_trip_preserves_all_characters(spark, tmp_path):
    rows = list(
        enumerate(
            generate_random_texts([*'",a \\\n\r\t#', "\r\n", "\xe9"], longest=6), 1
        )
    )
    df = spark.createDataFrame(rows, ["id", "text"])
    write_sheets(df, f"{tmp_path}/sheet", [], "id", ["text", "id"])
    assert read_sheet_rows(tmp_path / "sheet")[1:] == [
        [text, str(key)] for key, text in rows
    ]
    reloaded_df = read_sheets(spark, f"{tmp_path}/sheet").fillna("")
    assert_same_rows(reloaded_df, [(text, str(key)) for key, text in rows])


def test_manifest_parser_matches_reference(spark):
    fragments = ["a x\n", "b y\r\n", "a\xa0z\n", "A x", "other x\n", " ", "\n", "c w\n"]
    texts = generate_random_texts(fragments, longest=7)
    manifests = parse(spark, MANIFESTS, texts)
    parsed = [
        tracks and [tuple(track.values()) for track in tracks] for tracks in manifests
    ]
    assert parsed == [
        tracks and list(tracks.items()) for tracks in map(plain.read_manifest, texts)
    ]


def test_xml_external_entity_is_rejected(spark, tmp_path):
    (tmp_path / "private").write_text("not for the proceedings")
    document = f'<!DOCTYPE r [<!ENTITY x SYSTEM "file://{tmp_path}/private">]>{TITLE_TEMPLATE.format("&x;")}'
    assert parse(spark, TOCS, [document]) == [None]


def test_empty_and_non_utf8_files_are_flagged(spark, tmp_path):
    contents = {"empty": b"", "not_utf8": "caf\xe9 a.xml".encode("latin-1")}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    uploads_df = read_files(spark, {name: str(tmp_path / name) for name in contents})
    problems = dict(collect_rows(MANIFESTS.scan(uploads_df).files, "path", "problem"))
    assert problems == {name: name for name in contents}


def test_large_files_can_be_read_element_by_element(spark, tmp_path):
    document = build_toc_xml(
        paper(1, " Padded ", author("Ann", middle_name="")), paper(2, None)
    )
    (tmp_path / "whole.xml").write_text(document)
    (tmp_path / "cut.xml").write_text(document[:-40])
    first, second = read_toc_files(spark, f"{tmp_path}/whole.xml").collect()
    assert (first.paper_title, second.paper_title) == (" Padded ", None)
    assert first.authors[0].author[0].middle_name is None
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_toc_files(spark, f"{tmp_path}/cut.xml").collect()
