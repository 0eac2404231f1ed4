"""Check the queries over uploaded files against Python's standard XML and CSV parsers."""

from collections import defaultdict

import pytest

from colophon.plans import publication, streams, uploads
from tests import plain
from tests.plain import all_have_fields, full_name, get_authors
from tests.support import assert_same_rows, load

READERS = {
    "tracks.txt": plain.read_manifest,
    "rights.csv": plain.read_rights,
    "form.csv": plain.read_form,
}


class CurrentUploads:
    """The latest uploads in a data directory. A file's ``records`` are None if it is malformed."""

    def __init__(self, data_dir):
        self.all = sorted(
            load(data_dir, "source_files"), key=lambda file: file["file_id"]
        )
        self.current = {
            (file["conf_id"], file["path"]): dict(file) for file in self.all
        }
        self.conferences = {file["conf_id"] for file in self.all}
        for (_, path), file in self.current.items():
            if reader := plain.read_toc if path.endswith(".xml") else READERS.get(path):
                file["records"] = reader(file["content"])
        self.tocs = {
            key: file for key, file in self.current.items() if key[1].endswith(".xml")
        }

    def named(self, path):
        return [file for file in self.current.values() if file["path"] == path]

    def records(self, conf_id, path):
        return self.current.get((conf_id, path), {}).get("records")

    def listed(self, conf_id):
        """Map each manifest tag to its table of contents file, or an empty dict if it is missing."""
        manifest = self.records(conf_id, "tracks.txt") or {}
        return {
            tag: self.tocs.get((conf_id, path), {}) for tag, path in manifest.items()
        }


@pytest.fixture(scope="module")
def files(data_dir):
    return CurrentUploads(data_dir)


def enumerate_records(files):
    return [
        (f, pos, r)
        for f in files
        for pos, r in enumerate(f.get("records") or [], start=1)
    ]


def joined(paper, field):
    return ";".join(
        field(author) if callable(field) else author[field]
        for author in get_authors(paper)
    )


def test_toc_ingest(spark, data_dir, files):
    fields = (
        "first_name",
        "middle_name",
        "last_name",
        "affiliation",
        "country",
        "email_address",
    )
    expected = [
        (
            file["file_id"],
            paper_pos,
            author_pos,
            file["conf_id"],
            *list(paper.values())[:3],
        )
        + tuple(map(author.get, fields))
        for file, paper_pos, paper in enumerate_records(files.tocs.values())
        for author_pos, author in list(enumerate(get_authors(paper), start=1))
        or [(0, {})]
    ]
    assert_same_rows(uploads.toc_ingest(spark, data_dir), expected)


def test_rights_ingest(spark, data_dir, files):
    fields = ("title", "author", "email", "rights_granted", "aux_material", "doi")
    expected = [
        (file["file_id"], pos, file["conf_id"], *map(record.get, fields))
        for file, pos, record in enumerate_records(files.named("rights.csv"))
    ]
    assert_same_rows(uploads.rights_ingest(spark, data_dir), expected)


def test_form_ingest(spark, data_dir, files):
    expected = [
        (
            file["file_id"],
            pos,
            file["conf_id"],
            *form.values(),
            plain.parse_form_time(form["submitted"]),
        )
        for file, pos, form in enumerate_records(files.named("form.csv"))
    ]
    assert_same_rows(uploads.form_ingest(spark, data_dir), expected)


def test_manifest_ingest(spark, data_dir, files):
    expected = []
    for file in files.named("tracks.txt"):
        if error := plain.get_manifest_error(file["content"]):
            expected.append((file["conf_id"], 0, None, None, error))
        else:
            tracks = enumerate(file["records"].items(), start=1)
            expected += [(file["conf_id"], pos, *track, None) for pos, track in tracks]
    assert_same_rows(uploads.manifest_ingest(spark, data_dir), expected)


def test_tagged_track_scan(spark, data_dir, files):
    expected = [
        (conf_id, track_pos, paper_pos, tag, file["file_id"])
        + (paper["paper_type"], paper["paper_title"], len(get_authors(paper)))
        for conf_id in files.conferences
        for track_pos, (tag, file) in enumerate(files.listed(conf_id).items(), start=1)
        for _, paper_pos, paper in enumerate_records([file])
    ]
    assert_same_rows(uploads.tagged_track_scan(spark, data_dir), expected)


def test_source_file_audit(spark, data_dir, files):
    def classify_upload(upload):
        file = files.current[upload["conf_id"], upload["path"]]
        if file["file_id"] != upload["file_id"]:
            return "replaced", None
        if file.get("records") is None:
            return "broken" if "records" in file else "ignored", None
        is_required = (
            file["path"] in READERS or file in files.listed(file["conf_id"]).values()
        )
        return "ok" if is_required else "unlisted", len(file["records"])

    expected = [
        (u["file_id"], u["conf_id"], u["path"], *classify_upload(u)) for u in files.all
    ]
    assert_same_rows(uploads.source_file_audit(spark, data_dir), expected)


def test_record_tables_load(spark, data_dir, files):
    expected = []
    for conf_id in files.conferences:
        tocs_by_tag = files.listed(conf_id)
        exports = (
            files.records(conf_id, path) or [] for path in ("rights.csv", "form.csv")
        )
        if any(
            counts := [
                len(tocs_by_tag),
                len(enumerate_records(tocs_by_tag.values())),
                *map(len, exports),
            ]
        ):
            expected.append((conf_id, *counts))
    assert_same_rows(uploads.record_tables_load(spark, data_dir), expected)


def test_stream_toc_uploads(spark, data_dir, files):
    versions = defaultdict(dict)
    for file in files.all:
        if file["path"].endswith(".xml"):
            path_versions = versions[file["conf_id"], file["path"]]
            path_versions[file["file_id"]] = plain.read_toc(file["content"])
    expected = []
    for key, parsed in versions.items():
        valid_ids = [
            file_id for file_id, papers in parsed.items() if papers is not None
        ]
        latest_valid_id = max(valid_ids, default=None)
        author_counts = [
            len(get_authors(paper)) for paper in parsed.get(latest_valid_id, [])
        ]
        expected.append(
            (
                *key,
                len(parsed),
                len(parsed) - len(valid_ids),
                latest_valid_id,
                len(author_counts),
                sum(author_counts),
            )
        )
    assert_same_rows(streams.stream_toc_uploads(spark, data_dir), expected)


def test_proceedings_export(spark, data_dir, files):
    expected = [
        (
            file["file_id"],
            pos,
            paper["paper_type"] or "",
            paper["paper_title"] or "",
            joined(
                paper, lambda author: f"{full_name(author)}:{author['affiliation']}"
            ),
            authors[0]["email_address"] or "",
            ";".join(author["email_address"] for author in authors[1:]),
        )
        for file, pos, paper in enumerate_records(files.tocs.values())
        if (authors := get_authors(paper))
        and all_have_fields(authors, "first_name", "last_name", "affiliation")
        and all_have_fields(authors[1:], "email_address")
    ]
    assert_same_rows(publication.proceedings_export(spark, data_dir), expected)


def test_compliance_checklist(spark, data_dir, files):
    expected = []
    for (conf_id, _), file in files.tocs.items():
        matches = sorted(
            (
                paper_number,
                paper["paper_title"],
                record["doi"] is None,
                record["doi"],
                pos,
            )
            for _, pos, paper in enumerate_records([file])
            if (paper_number := plain.parse_paper_number(paper, file["preamble"]))
            is not None
            and all_have_fields(
                get_authors(paper), "first_name", "last_name", "email_address"
            )
            for record in files.records(conf_id, "rights.csv") or []
            if record["title"] and plain.clean_title(record) == paper["paper_title"]
        )
        for row_no, (paper_number, title, _, doi, pos) in enumerate(matches, start=1):
            paper = file["records"][pos - 1]
            contacts = (joined(paper, full_name), joined(paper, "email_address"))
            paper_fields = (
                conf_id,
                file["file_id"],
                row_no,
                paper_number,
                title,
                paper["paper_type"],
            )
            expected.append((*paper_fields, *contacts, doi, *[""] * 7, "OK"))
    assert expected
    assert_same_rows(publication.compliance_checklist(spark, data_dir), expected)


def test_registration_report(spark, data_dir, files):
    expected = []
    for conf_id in files.conferences:
        papers_by_tag = {
            tag: file.get("records") for tag, file in files.listed(conf_id).items()
        }
        forms = files.records(conf_id, "form.csv")
        if papers_by_tag and None not in (forms, *papers_by_tag.values()):
            expected += [
                (conf_id, *row) for row in expected_status_rows(papers_by_tag, forms)
            ]
    assert expected
    assert_same_rows(publication.registration_report(spark, data_dir), expected)


def expected_status_rows(papers_by_tag, forms):
    def get_status(name):
        return "registered" if name else "not-registered"

    attendees, titles = defaultdict(set), set()
    for tag, paper in (
        (tag, paper) for tag, papers in papers_by_tag.items() for paper in papers
    ):
        if not all_have_fields(
            get_authors(paper),
            "first_name",
            "last_name",
            "affiliation",
            "email_address",
        ):
            continue
        titles.add(title := paper["paper_title"])
        countries = {author["country"] for author in get_authors(paper)} - {
            None,
            "None",
        }
        author_fields = [
            joined(paper, field)
            for field in (full_name, "email_address", "affiliation")
        ]
        paper_fields = (paper["paper_type"] or "N/A", title or "N/A")
        row = (*paper_fields, *author_fields, ";".join(sorted(countries)), tag)
        for name in [
            form["author_r"] for form in forms if form["p_title"] == title
        ] or [None]:
            attendees[(*row, get_status(name), "included")].add(name or "N/A")
    yield from ((*row, ", ".join(sorted(names))) for row, names in attendees.items())
    for title, name in ((form["p_title"], form["author_r"]) for form in forms):
        if title not in titles:
            yield "N/A", title or "N/A", *["N/A"] * 5, get_status(
                name
            ), "excluded", name or "N/A"


def test_publication_batch_run(spark, data_dir, files):
    expected = []
    for conf_id in files.conferences:
        fixed_name_files = {
            path: files.current.get((conf_id, path)) for path in READERS
        }
        tocs = {
            path: file
            for (file_conf_id, path), file in files.tocs.items()
            if file_conf_id == conf_id
        }
        manifest_paths = (files.records(conf_id, "tracks.txt") or {}).values()
        inputs_by_job = {
            "export": tocs,
            "checklist": {**tocs, "rights.csv": fixed_name_files.pop("rights.csv")},
            "report": {
                **fixed_name_files,
                **{path: tocs.get(path) for path in manifest_paths},
            },
        }
        for job, inputs in inputs_by_job.items():
            missing = [path for path, file in inputs.items() if not file]
            malformed = [
                path
                for path, file in inputs.items()
                if file and file["records"] is None
            ]
            first_invalid_path = min(missing + malformed, default=None)
            status = (
                "complete" if inputs and first_invalid_path is None else "incomplete"
            )
            expected.append(
                (
                    conf_id,
                    job,
                    status,
                    len(inputs),
                    len(missing),
                    len(malformed),
                    first_invalid_path,
                )
            )
    assert_same_rows(publication.publication_batch_run(spark, data_dir), expected)
