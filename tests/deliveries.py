"""Synthetic text feed files for tests, including deliberately malformed lines."""

from __future__ import annotations

from pathlib import Path


def format_movie_line(
    item_id: object, title: str, release_date: str, *genre_indices: int
) -> str:
    genre_flags = "|".join("1" if i in genre_indices else "0" for i in range(19))
    return f"{item_id}|{title}|{release_date}|||{genre_flags}"


VALID_RATING_LINES = [
    "1\t10\t4\t100",
    "1\t10\t4\t100",
    " 2 \t11\t 3.5\t\r",
    "9\t99\t5\t7",
]
INVALID_RATING_LINES = {
    "user\titem\trating\ttime": "invalid user_id",
    "1,10,4,100": "expected 4 fields, found 1",
    "1\t-10\t4\t100": "invalid item_id",
    "1\t10\t6\t100": "invalid rating",
    "1\t10\t4e0\t100": "invalid rating",
    "1\t10\t4\t1234567890123456789": "invalid rated_at",
}
LINES_BY_FILE = {
    "ratings/a.txt": [*VALID_RATING_LINES, "", "\r"],
    "ratings/b.txt": list(INVALID_RATING_LINES),
    "movies/a.txt": [
        format_movie_line(10, '"Été" ', "07-Mar-1994", 0, 18),
        format_movie_line(12, "Pipe|Dream", ""),
    ],
    "movies/b.txt": [
        format_movie_line(11, "First", "01-Jan-2001", 1),
        format_movie_line(" 11", "Second", "soon"),
    ],
    "viewers/a.txt": ["1|24|M|writer|00123", "2||f| |K1A", "3|old|M|writer|1"],
}


def write_lines(path: Path, lines: list[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode("latin-1"))


def write_feed_files(output_dir: Path) -> str:
    for relative_path, lines in LINES_BY_FILE.items():
        write_lines(output_dir / relative_path, lines)
    return str(output_dir)
