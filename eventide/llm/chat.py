"""Chat transcripts in one canonical form, with the speakers recovered by a hidden Markov model.

A transcript is a sequence of lines. Who speaks is hidden; what can be seen of a line is a speaker
marker (a role column, `User:`, `### Assistant`, `<|system|>`, ...), which may be missing or wrong,
and its length and form. A Viterbi search finds the most likely speakers of all lines together.
Lines of one speaker are then joined into turns and rendered alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

ROLES = ("system", "user", "assistant")
# Names that transcripts use for each speaker.
NAMES = {
    "system": "system instruction instructions context".split(),
    "user": "user human you customer question q prompt client visitor".split(),
    "assistant": "assistant ai bot chatbot chatgpt gpt model answer a response agent".split(),
}
SPEAKER = {name: ROLES.index(role) for role, names in NAMES.items() for name in names}
ANY = "|".join(sorted(SPEAKER, key=len, reverse=True))
MARKER = re.compile(rf"^\s*(?:<\|(?:im_start\|>)?\s*({ANY})(?:\|>|\s*$)\s*|#{{1,6}}\s*({ANY})\s*(?::|$)\s*|[\[*]{{0,2}}({ANY})[\]*]{{0,2}}\s*:[*]{{0,2}}\s*)", re.IGNORECASE)
END = re.compile(r"\s*(?:<\|im_end\|>|<\|end\|>|</s>)\s*$")
SECTION = 1024
LENGTHS = 12
TRUSTED = 0.998
# Chances of the next speaker: within a row of the table, and from one row to the next.
WITHIN = np.log(np.array([[0.98, 0.01, 0.01], [0.005, 0.98, 0.015], [0.005, 0.015, 0.98]]))
BETWEEN = np.log(np.array([[0.10, 0.85, 0.05], [0.01, 0.10, 0.89], [0.01, 0.89, 0.10]]))
FIRST = np.log(np.array([0.25, 0.70, 0.05]))


def form(text: str) -> int:
    """What a line looks like: the logarithm of its length, and whether it asks."""
    return min(len(text).bit_length(), LENGTHS - 1) * 2 + text.rstrip().endswith("?")


def line_forms(turns: DataFrame, role: str = "role", text: str = "text") -> np.ndarray:
    """Log-chance of each form of a first line under each speaker, counted over all rows that name one."""
    known = F.lower(F.trim(role))
    kind = F.coalesce(*(F.when(known.isin(*names), i) for i, names in enumerate(NAMES.values())))
    line = F.element_at(F.split(F.coalesce(text, F.lit("")), "\n"), 1)
    length = F.least(F.when(F.length(line) > 0, F.floor(F.log2(F.length(line))) + 1).otherwise(0), F.lit(LENGTHS - 1))
    counted = turns.select(kind.alias("kind"), (2 * length + F.rtrim(line).endswith("?").cast("int")).cast("int").alias("form")).where("kind is not null").groupBy("kind", "form").count()
    table = np.ones((len(ROLES), 2 * LENGTHS))
    for kind, seen, count in counted.collect():
        table[kind, seen] += count
    return np.log(table / table.sum(1, keepdims=True))


def scores(marker: int, seen: int, new: bool, chances: np.ndarray) -> np.ndarray:
    """Log-chance of one line under each speaker. A marker is -1 where there is none."""
    score = chances[:, seen] if new else np.zeros(len(ROLES))
    if marker >= 0:
        score = score + np.where(np.arange(len(ROLES)) == marker, np.log(TRUSTED), np.log((1 - TRUSTED) / 2))
    return score


def bridge(markers: list[int], forms: list[int], starts_row: list[bool], chances: np.ndarray) -> np.ndarray:
    """Score of the best path through a section's lines, by the speaker of its first line and of its last."""
    best = np.where(np.eye(len(ROLES), dtype=bool), 0.0, -np.inf) + scores(markers[0], forms[0], starts_row[0], chances)
    for marker, seen, new in zip(markers[1:], forms[1:], starts_row[1:]):
        steps = BETWEEN if new or marker >= 0 else WITHIN
        best = (best[:, :, None] + steps).max(1) + scores(marker, seen, new, chances)
    return best


def ends(bridges: list[np.ndarray]) -> list[tuple[int, int]]:
    """The speakers of the first and last line of each section on the best path through all of them."""
    best, back = FIRST, []
    for i, table in enumerate(bridges):
        if i:
            steps = best[:, None] + BETWEEN
            entered, best = steps.argmax(0), steps.max(0)
        else:
            entered = np.zeros(len(ROLES), int)
        through = best[:, None] + table
        back.append((entered, through.argmax(0)))
        best = through.max(0)
    found, last = [], int(best.argmax())
    for entered, firsts in reversed(back):
        first = int(firsts[last])
        found.append((first, last))
        last = int(entered[first])
    return found[::-1]


def speakers(markers: list[int], forms: list[int], starts_row: list[bool], chances: np.ndarray, fixed: tuple[int, int] | None = None) -> list[int]:
    """Viterbi: the most likely speaker of each line, given those of the first and last line if `fixed`."""
    best, back = FIRST, []
    if fixed:
        best = np.where(np.arange(len(ROLES)) == fixed[0], 0.0, -np.inf)
    for i, (marker, seen, new) in enumerate(zip(markers, forms, starts_row)):
        if i:
            steps = best[:, None] + (BETWEEN if new or marker >= 0 else WITHIN)
            back.append(steps.argmax(0))
            best = steps.max(0)
        best = best + scores(marker, seen, new, chances)
    path = [fixed[1] if fixed else int(best.argmax())]
    for pointers in reversed(back):
        path.append(int(pointers[path[-1]]))
    return path[::-1]


def observed(rows: list[tuple[str | None, str | None]]) -> tuple[list[int], list[int], list[bool], list[str], list[int]]:
    """Per line of the rows, each a role and a text: marker, form, whether it starts its row, text and row.

    Where the role names the speaker, the text is all theirs: "Answer: 4" keeps its first word.
    """
    markers, forms, starts, lines, owner = [], [], [], [], []
    for i, (role, text) in enumerate(rows):
        known = SPEAKER.get((role or "").strip().lower(), -1)
        for k, line in enumerate((text or "").split("\n")):
            found = MARKER.match(line) if known < 0 else None
            named = SPEAKER[next(filter(None, found.groups())).lower()] if found else -1
            if k == 0 and not found:
                named = known
            line = END.sub("", line[found.end() :] if found else line)
            markers.append(named), forms.append(form(line)), starts.append(k == 0), lines.append(line), owner.append(i)
    return markers, forms, starts, lines, owner


def parse(rows: list[tuple[str | None, str | None]], chances: np.ndarray, fixed: tuple[int, int] | None = None) -> list[list[tuple[int, str]]]:
    """Split the rows of a section into turns: per row, speaker and text."""
    markers, forms, starts, lines, owner = observed(rows)
    turns: list[list[tuple[int, str]]] = [[] for _ in rows]
    for speaker, row, line in zip(speakers(markers, forms, starts, chances, fixed) if rows else (), owner, lines):
        if turns[row] and turns[row][-1][0] == speaker:
            turns[row][-1] = (speaker, f"{turns[row][-1][1]}\n{line}")
        else:
            turns[row].append((speaker, line))
    return turns


def sections(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows of each section; rows of one section, named by their first two columns, follow each other."""
    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if held and row[:2] != held[0][:2]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def section_ends(rows: DataFrame, chances: np.ndarray) -> DataFrame:
    """Speakers of the first and last line of every section of conversations with several. Columns: conv_id, section, first, last."""
    several = (rows.select("conv_id", "section").distinct().groupBy("conv_id").agg(F.collect_list("section").alias("parts")).where("size(parts) > 1")
               .select(F.col("conv_id").alias("long_id"), F.explode("parts").alias("part")))
    rows = rows.join(several, F.col("conv_id").eqNullSafe(F.col("long_id")) & (F.col("section") == F.col("part")), "left_semi")

    def cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in sections(batches):
            table = bridge(*observed([(r[3], r[4]) for r in held])[:3], chances)
            yield pa.RecordBatch.from_arrays([pa.array([held[0][0]], pa.int64()), pa.array([held[0][1]], pa.int64()), pa.array([table.ravel().tolist()])], ["conv_id", "section", "bridge"])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv, parts in zip(batch.column("conv_id").to_pylist(), batch.column("parts").to_pylist()):
                found = ends([np.array(p["bridge"]).reshape(len(ROLES), -1) for p in parts])
                columns = [conv] * len(parts), [p["section"] for p in parts], [f for f, _ in found], [t for _, t in found]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["conv_id", "section", "first", "last"])

    bridges = dealt(rows).mapInArrow(cross, "conv_id long, section long, bridge array<double>")
    return (bridges.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("section", "bridge"))).alias("parts"))
            .mapInArrow(chain, "conv_id long, section long, first long, last long"))


def dealt(rows: DataFrame) -> DataFrame:
    """Every section in one task, its rows in order."""
    return rows.repartition("conv_id", "section").sortWithinPartitions("conv_id", "section", "turn", "text", "role")


def canonical(turns: DataFrame, chances: np.ndarray | None = None) -> DataFrame:
    """One row per turn of each conversation: conv_id, turn, part, role, text and `rendered`.

    Takes conv_id, turn, role and text. A row whose text holds several speakers becomes several
    parts. Rows are read in the order of turn, null first, then text. Null texts count as empty, null
    ids as one conversation. A conversation is parsed in sections of 1,024 turn numbers, so that none
    has to fit into one task. The speakers at the cuts are settled first, over the whole conversation,
    so the result does not depend on where the cuts fall. Repeated rows stay.
    """
    chances = line_forms(turns) if chances is None else chances
    # A null turn comes before all others, so it belongs to a section before theirs.
    section = F.coalesce(F.floor(F.col("turn") / SECTION), F.lit(-(1 << 62))).alias("section")
    rows = turns.select("conv_id", section, "turn", "role", "text")
    cuts = section_ends(rows, chances).select(F.col("conv_id").alias("cut_id"), F.col("section").alias("cut_section"), "first", "last")
    rows = rows.join(cuts, F.col("conv_id").eqNullSafe(F.col("cut_id")) & (F.col("section") == F.col("cut_section")), "left").drop("cut_id", "cut_section")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in sections(batches):
            parsed = parse([(r[3], r[4]) for r in held], chances, None if held[0][5] is None else held[0][5:7])
            made = [(row[0], row[2], part, ROLES[speaker], text) for row, turn in zip(held, parsed) for part, (speaker, text) in enumerate(turn)]
            columns = zip(*made)
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "turn", "part", "role", "text"])

    parsed = dealt(rows).mapInArrow(run, "conv_id long, turn long, part int, role string, text string")
    return parsed.withColumn("rendered", F.concat(F.lit("<|"), "role", F.lit("|>\n"), F.trim("text"), F.lit("\n<|end|>\n")))


def chat_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every turn of every conversation with its speaker, in canonical form."""
    return canonical(read_table(spark, tables_dir, "conversations"))
