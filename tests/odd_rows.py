"""Edge-case rows that the tests append to the sample tables. All texts, handles, URLs and malformed lines are synthetic."""

from datetime import UTC, datetime, timedelta

NAN, INFINITY = float("nan"), float("inf")
VIRAL_TWEET = "RT @Made_Up sooo happy, love this day! http://lnk.example/a1"

TEXTS = [
    None,
    "",
    "   ",
    "\t",
    "the and of",
    "zzqx qqzx",
    "love",
    "love zzqx",
    "good day sad night",
    "night sad day good",
    "boo&gt;o &&amp;amp; &ltgt;x",
    "@ @a @A @a-b_c@d mail@host.example http://x.example/@hidden!",
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}STANBUL \N{KELVIN SIGN}ING LOVE ｌｏｖｅ straße",
    ' "love", she said \\ and \\"left\\" ',
    '"unclosed sad',
    "ends in a backslash, sad\\",
    "# looks like a comment, great",
    "\N{ZERO WIDTH NO-BREAK SPACE}starts with a byte-order mark love",
    "line\N{LINE SEPARATOR}separator and\x85next line happy",
    '""',
    "null",
    "s" + "o" * 20_000 + " " + 'good, \\ "bad" ' * 1500,
    *[VIRAL_TWEET] * 40,
]

_NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
_DELAYS = [
    timedelta(0),
    timedelta(minutes=10),
    timedelta(minutes=10, microseconds=1),
    timedelta(days=-2),
    None,
]


def _quote_field(text: str | None, escaped_quote: str) -> str:
    escaped = (
        (text or "").replace("\\", "\\\\") if escaped_quote == '\\"' else text or ""
    )
    return '"' + escaped.replace('"', escaped_quote) + '"'


def _file_rows(file_name: str, lines: list[str]) -> list[tuple]:
    return [(file_name, line_no, line) for line_no, line in enumerate(lines, start=1)]


def _feed_line(index: int, text: str | None) -> tuple:
    received_at = _NEW_YEAR + timedelta(microseconds=index - 12)
    delay = _DELAYS[index % len(_DELAYS)]
    return -index, received_at, None if delay is None else received_at - delay, text


CORPUS_LINES = [
    "7,1,a header whatever it says",
    "",
    "  \r",
    "\t",
    "+8,0,plus sign\r",
    '"-9","1","quoted numbers"',
    "9223372036854775807,1,largest id",
    "9223372036854775808,1,too large",
    " 10,1,space before the id",
    "1e3,1,not digits",
    "\N{ARABIC-INDIC DIGIT ONE},1,not ASCII",
    "11,1.0,label",
    "12",
    "13,1",
    '14,0,""',
    '15,1,"closed" late',
    '16,1,"never closed\\"',
    '17,1,fine,"a later field is broken',
    '18,0,say "hi" \\ twice',
    '19,1,"doubled ""quotes"""',
    '20,1,"a\\nb"',
    *(f"21,{i % 2}," + _quote_field(text, '\\"') for i, text in enumerate(TEXTS)),
]

SHEET_LINES = [
    "Text,A,B,C,Truth\r",
    " \r",
    ",1,1,1,1\r",
    '"",0,,?,0',
    'love,"1","0",#N/A,"1","broken later',
    'sad,1,1,"1,1',
    '"a"b,1,1,1,1',
    '"a"",1,1,1,1',
    '"back\\",1,1,1,0',
    "great,1,1,1",
    "great,1,1,1, 1",
    *(_quote_field(text, '""') + f",1,0,1,{i % 2}\r" for i, text in enumerate(TEXTS)),
]

OUTPUT_LINES = [
    "",
    ",,,,",
    's,love,"1","",0\r',
    "s,love,1,1",
    "s,love,1,1,1,",
    "s,love,1,2,1",
    "s,love,1, 1,1",
    's,love,1,1,"1',
    's,love,"0,1",1,1',
    's,love,1,1,1,"cut',
    *(" s ," + _quote_field(text, '\\"') + ",1,0," for text in TEXTS),
]

_UNIT_VECTOR = [1.0] + [0.0] * 63

ROWS = {
    "labelled_tweets": [
        (-i, [0, 1, 1, None, 0, 4][i % 6], text) for i, text in enumerate(TEXTS * 2)
    ],
    "tweet_stream": [
        *(_feed_line(i, text) for i, text in enumerate(TEXTS * 2)),
        (-1000, _NEW_YEAR - timedelta(days=30), None, "the"),
    ],
    "audited_tweets": [
        *((text, 1, None, 7, i % 2) for i, text in enumerate(TEXTS)),
        ("love", 0, 0, 0, 1),
        ("great", 0, 1, 0, 11),
        (None, None, None, None, None),
    ],
    "corpus_lines": _file_rows("odd.csv", CORPUS_LINES),
    "sheet_lines": _file_rows("odd.csv", SHEET_LINES),
    "output_lines": [
        *_file_rows("odd/deep/part.csv", OUTPUT_LINES),
        *_file_rows("no-folder.csv", ["cut off"]),
        *_file_rows("stuck/part.csv", [f"s,text {i},1,1,0" for i in range(10)]),
    ],
    "score_pairs": [
        *(
            ("edges", score, label)
            for score in (0.0, -0.0, 0.005, 0.125, 0.3, 0.375, 0.5, 1.0)
            for label in (0, 1, 1)
        ),
        *(("Edges", score, 0) for score in (0.2, 0.9)),
        *(("constant", 0.4, label) for label in (0, 1, 0)),
        *(("unusable", score, 1) for score in (None, NAN, INFINITY, -0.1)),
        ("unusable", 0.5, None),
    ],
    "fold_predictions": [
        *(
            (0, "odd", f"list {i}", 0, values)
            for i, values in enumerate([None, [], [0.5], [0.1, NAN], [0.0] * 3])
        ),
        *[(-1, "odd", "one fold", 9, [None, 0.5])] * 3,
        *(
            (-i, "tied", setting, i // 3, [0.0, 0.1 * i])
            for i in range(9)
            for setting in ("b", "B")
        ),
        (123, "odd", "withdrawn", 0, [0.5, 0.5]),
    ],
    "embeddings": [
        (-1, None, 1),
        (-2, [1.0], 1),
        (-3, [0.0] * 64, 1),
        (-4, [NAN, *_UNIT_VECTOR[1:]], 1),
        (-5, [INFINITY, *_UNIT_VECTOR[1:]], 1),
        (-6, [*_UNIT_VECTOR[:-1], None], 1),
        (-7, _UNIT_VECTOR, None),
        *((-10 - i, [3.0 * value for value in _UNIT_VECTOR], i % 3) for i in range(14)),
    ],
}
