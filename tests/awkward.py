"""Generate small random tables that consist mostly of edge cases.

All names, email addresses and malformed files are synthetic. Values are drawn from short lists so
that they collide often, and are heavily skewed toward the first conference, title and email address.
"""

import csv
import io
from datetime import datetime, timedelta, timezone
from random import Random

from colophon.schemas import CHECKS, FORM_FIELDS, RIGHTS_HEADERS
from tests.support import build_toc_xml

CONFERENCE_IDS = [1, 1, 1, 1, 2, 3, 4, 5, -6, 2**40]
START_TIME = datetime(2021, 4, 3, 12, tzinfo=timezone.utc)

TITLES = [
    *["Shared Title"] * 4,
    *[
        None,
        "",
        " ",
        "N/A",
        "NA",
        "null",
        "shared title",
        "Shared Title ",
        "\xa0Shared Title",
    ],
    *[
        "Caf\xe9 Queues",
        "Cafe\u0301 Queues",
        "\ufb01ne \uff27rids",
        "fine grids",
        "?!",
        "ab",
        "b",
    ],
    *[
        "On \\alpha Decay",
        "On \\alpha Decay\t",
        "On \\alpha",
        "\\Omega",
        "On",
        "a\x00b",
        "a\x00c",
    ],
    *[
        'A "Quoted", Study',
        "Two\nLines",
        "Two\r\nLines",
        "\U0001f600 Maps",
        "\uff5e Maps",
    ],
    *[
        "one two three four five",
        "One, Two, Three, Four, Five, Six",
        "five four three two one one",
    ],
    *[
        "one two three four six seven",
        "Shared Titel",
        "Sharde Titel",
        "Shared Title II",
    ],
    *[f"Study {number} of Sparse Swarms" for number in range(30)],
]
PAPER_TYPES = [
    "Full Paper",
    "Full Paper",
    "full paper",
    "Poster",
    "",
    "N/A",
    None,
    'a "b", c',
]
TAGS = ["main", "main", "poster", "Poster", "01", "ws/edge", "caf\xe9"]
PREAMBLES = ["c-p", "c-p", "c-p", "c-p", "c.p", "[c]+", "", None]
PAPER_NUMBERS = [
    *"1234567",
    "007",
    " 7\xa0",
    "+7",
    "-7",
    "7.0",
    "",
    "x",
    "\u0667",
    "2147483648",
    "7c-p8",
]
PAGES = [None, "0", "1", "02", "6 ", "20", "21", "x"]
EMAILS = [
    *["hot@x.example"] * 6,
    *[" HOT@x.example\u2003", "", " ", "NA", "a;b@y.example", "\xc9@y.example", None],
    *[f"p{number}@uni{number % 5}.example" for number in range(60)],
]
AUTHOR_VALUES = {
    "first_name": [
        *["Ann", "ANN", "J\xf6rg", "Jorg", "Eve Lyn", "Kai", "A;B", "-", " "] * 3,
        None,
    ],
    "middle_name": [None, None, None, "B.", "", " "],
    "last_name": [
        *["Cole", "Cole", "Cole", "Dahl", "D'Or", "C:D", "\u30ae\u30be", ""] * 3,
        None,
    ],
    "affiliation": [
        *["Univ X", " univ x", "Lab Y, Inc.", "Z; W: V", "", "NA", "."] * 3,
        None,
    ],
    "country": [
        None,
        "None",
        "Peru",
        "peru",
        "Chile",
        "",
        "N/A",
        "\U0001f600",
        "\uff5e",
    ],
    "email_address": EMAILS,
    "sequence_no": ["1", "2", "01", None],
    "contact_author": ["Y", "N", "y", None],
    "profile_id": [None] * 60 + ["", "", "7", " 7", "8"],
}
FORM_TIMES = [
    *["3/4/21 0:00", "03/04/21 23:59", "4/4/21 2:30", "26/9/21 2:30", "29/2/20 9:05"],
    *["1/1/99 1:00", "29/2/21 9:05", "3/4/21 24:00", "3/4/2021 1:00", " 3/4/21 1:00"],
    *["3/4/21 1:00\n", "3/4/21 1:0"],
    *["0/4/21 1:00", "3/13/21 1:00", "3/4/21 1:60", "\u0663/4/21 1:00", "NA", None],
]
ATTENDEES = [
    "Ann Cole",
    "cole, ann",
    "Jorg Dahl and Kai D'Or",
    " ",
    "Eve Cole",
    "",
    "NA",
    None,
]
REVIEW_CELLS = ["OK"] * 14 + [
    "ok",
    "FALSE",
    "false",
    " FALSE",
    "",
    " ",
    "maybe",
    None,
    None,
]
DOIS = [
    *[f"https://doi.example/10.5555/{number}" for number in range(40)],
    *[
        "10.5555/A",
        " HTTP://h/10.5555/a\n",
        "10.555/a",
        "10.5555/a b",
        "10.5555/",
        " ",
        "NA",
        None,
    ],
]
TITLE_SUFFIXES = [
    *[
        "",
        " full strip notes",
        "\xa0\x1ffull strip notes",
        " \\pubDOI{10.5555/1} full strip notes",
    ],
    *["\\pubDOI{ 10.5555/A }\\pubDOI{x}", "\\pubDOI{}", " \\pubDOI{open"],
]
AUTHOR_LISTS = [
    "Ann Cole:X",
    "ann cole:Z; W;Jorg Dahl:",
    "Kai Cole:X;Ann Cole:X",
    ":X",
    None,
]
GRANTS = [
    *[
        "Full Paper",
        "Full\tpdf 03-Apr-2021 License",
        "pdf 04-Apr-2021",
        "x pdf 05-Apr-20219",
    ],
    *[
        "x pdf 31-Apr-2021",
        "x pdf 05-APR-2021",
        "pdfx pdf 05-Apr-2021",
        "PDF 05-Apr-2021",
    ],
    *["NA", None],
]


def generate_edge_case_tables(seed):
    """Return the generated records for every table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    pick = generator.pick
    deadlines = [START_TIME, START_TIME, START_TIME + timedelta(hours=12), None]
    edits = [generator.edit(key) for key in range(400)]
    return {
        "conferences": [
            pick(
                conf_id=[key],
                series=["s", "s", "s", None],
                edition_year=[2019, 2021, 2022, None],
                deadline=deadlines,
            )
            for key in (1, 2, 3, 4, -6, 9)
        ],
        "tracks": [
            pick(
                track_id=[key],
                conf_id=[*CONFERENCE_IDS, 8],
                tag=TAGS,
                preamble=PREAMBLES,
            )
            for key in range(12)
        ],
        "papers": [generator.paper(paper_key=[3 * key - 20]) for key in range(220)]
        + [generator.paper(paper_key=[2**50 + key], conf_id=[7]) for key in range(20)],
        "toc_downloads": [generator.download(key) for key in range(150)],
        "rights_records": [generator.rights(rights_id=[key]) for key in range(150)]
        + [generator.rights(rights_id=[-key], conf_id=[7]) for key in range(1, 21)],
        "registrations": generator.registrations(200),
        "review_rows": [
            pick(
                row_id=[key],
                conf_id=CONFERENCE_IDS,
                paper_key=[None, *range(-20, 130, 3), 9999],
                **dict.fromkeys(CHECKS, REVIEW_CELLS),
            )
            for key in range(80)
        ],
        "check_edits": edits + edits[::7],
        "match_labels": [
            pick(
                reg_id=range(-5, 60),
                paper_key=[1, 4, 7, 8],
                is_match=[True, False, False, None],
            )
            for _ in range(150)
        ],
        "source_files": generator.uploads(n_conferences=24),
        "page_proofs": [
            pick(
                proof_id=[key],
                paper_key=range(-20, 400),
                start_page=PAGES,
                end_page=PAGES,
            )
            for key in range(300)
        ],
    }


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = Random(seed)

    def pick(self, **choices):
        return {name: self.random.choice(values) for name, values in choices.items()}

    def paper(self, **choices):
        choice = self.random.choice
        defaults = {
            "conf_id": CONFERENCE_IDS,
            "track_id": [0, 0, 0, 0, *range(13)],
            "tag": TAGS,
            "paper_type": PAPER_TYPES,
            "paper_title": TITLES,
            "event_tracking_number": [
                *(p + choice(PAPER_NUMBERS) for p in PREAMBLES[:-1] * 2),
                None,
            ],
            "start_page": [None, "1", "3", "5", " 9", "12", "x"],
            "end_page": [None, "2", "4", "8", "11", "30"],
            "authors": [
                *[[self.block()]] * 12,
                [self.block(), self.block()],
                [None],
                [],
                None,
            ],
        }
        return self.pick(**{**defaults, **choices})

    def block(self):
        authors = [
            self.pick(**AUTHOR_VALUES)
            for _ in range(self.random.choice([1, 1, 2, 2, 3]))
        ]
        return {
            "author": self.random.choice([*[authors] * 20, [*authors, None], [], None])
        }

    def download(self, entry_id):
        timestamps = [START_TIME + timedelta(days=day) for day in range(4)]
        tracking_numbers = ["c-p1", " c-p1", "c-p2", "c-p3", "", None]
        return self.paper(
            entry_id=[entry_id],
            track_id=[0, 0, 1, 2, 3, *range(20, 24)],
            downloaded_at=timestamps,
            event_tracking_number=tracking_numbers,
            paper_title=TITLES[:6],
        )

    def rights(self, **choices):
        title = self.random.choice(TITLES)
        defaults = {
            "conf_id": CONFERENCE_IDS,
            "title": [title and title + suffix for suffix in TITLE_SUFFIXES],
            "author": AUTHOR_LISTS,
            "email": ["A@x.example see link", "\xa0b@x.example", " ", "None", None],
            "rights_granted": GRANTS,
            "doi": DOIS,
        }
        return self.pick(**{**defaults, **choices})

    def form(self):
        return self.pick(
            conf_id=[*CONFERENCE_IDS, 10],
            submitted=FORM_TIMES,
            username=EMAILS,
            p_id=[*PAPER_NUMBERS, None],
            p_title=TITLES,
            p_type=PAPER_TYPES,
            author_r=ATTENDEES,
        )

    def registrations(self, count):
        forms = [self.form() for _ in range(count)]
        return [
            {**form, "reg_id": reg_id} for reg_id, form in enumerate(forms + forms[::5])
        ]

    def edit(self, edit_id):
        minutes = [0, 0, 30, 60, 91, 121.001, 200, *range(300, 3000, 29)]
        return self.pick(
            edit_id=[edit_id],
            conf_id=[1, 1, 1, 2],
            row_id=[*[0] * 30, *range(60), 999],
            check_name=[*CHECKS, *CHECKS[:2] * 4, "DOI_check", ""],
            check_value=[*REVIEW_CELLS, "FALSE"],
            reviewer=["robot", "robot", "robot", "Robot", "", None],
            edited_at=[START_TIME + timedelta(minutes=minute) for minute in minutes],
        )

    def uploads(self, n_conferences):
        content_factories = {
            "a.xml": self.toc,
            "toc/B c\xe9.xml": self.toc,
            "toc/b.xml": self.toc,
            "tracks.txt": self.manifest,
            "rights.csv": self.rights_export,
            "form.csv": self.form_export,
            "notes.XML": self.toc,
        }
        files = [
            {
                "conf_id": conf_id,
                "path": path,
                "content": factory(),
                **self.pick(preamble=PREAMBLES),
            }
            for conf_id in range(n_conferences)
            for path, factory in content_factories.items()
            for _ in range(self.random.choice([*[1] * 12, 0, 2, 3]))
        ]
        self.random.shuffle(files)
        return [{**file, "file_id": file_id} for file_id, file in enumerate(files)]

    def toc(self):
        papers = [
            self.paper(paper_title=TITLES[:34]) for _ in range(self.random.randrange(9))
        ]
        text = build_toc_xml(*papers, *papers[:1]).replace("\x00", "")
        valid = [
            "\ufeff" + text,
            text + "<!-- done -->",
            text.replace("Shared", "<![CDATA[Sh]]>&#97;red"),
            text.replace("<middle_name></middle_name>", ""),
            text.replace("<paper>", '<paper id="1"><extra><paper_title/></extra>'),
        ]
        malformed = [text[:-9], text + "<more/>", text.replace("\n</e", "&</e"), ""]
        return self.random.choice([*[text] * 20, *valid * 3, *malformed])

    def manifest(self):
        valid = [
            "main a.xml\nposter toc/b.xml\n",
            "01\ttoc/b.xml\r\n Main\xa0a.xml \r\nmain a.xml",
            "x gone.xml\nws/edge a.xml\nx toc/b.xml\n",
        ]
        malformed = [
            "",
            "\n",
            "a a.xml\n\n",
            "a b c",
            "other a.xml",
            "N/A a.xml",
            "a notes.XML",
        ]
        return self.random.choice([*valid * 7, *malformed])

    def rights_export(self):
        columns = self.random.sample(
            list(RIGHTS_HEADERS), self.random.choice([16, 16, 16, 13])
        )
        records = [self.rights() for _ in range(self.random.choice([0, 30, 30, 30]))]
        header = [*(RIGHTS_HEADERS[column] for column in columns), "Author"]
        return self.csv(
            header, [[record.get(column) for column in columns] for record in records]
        )

    def form_export(self):
        records = [self.form() for _ in range(self.random.choice([0, 20, 20, 20]))]
        header = ["Time", "Your\nemail", "Id", 'The "title"', "", "Who"]
        return self.csv(
            header, [[record[field] for field in FORM_FIELDS] for record in records]
        )

    def csv(self, header, records):
        buffer = io.StringIO()
        newline = self.random.choice(["\n", "\r\n"])
        quoting = self.random.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        rows = [header, *records, *(record[:4] for record in records[:2])]
        csv.writer(buffer, quoting=quoting, lineterminator=newline).writerows(rows)
        text = buffer.getvalue()
        valid = [
            text,
            "\ufeff" + text,
            text.removesuffix(newline),
            f'{text}{newline} {newline}"",a"b\\{newline}',
        ]
        malformed = [text + '"open', text + "," * len(header), "", "a,b" + newline]
        return self.random.choice([*valid * 7, *malformed])
