"""Chat turns recovered from plain transcripts by a hidden Markov model.

A transcript is a run of lines, some with a speaker's marker such as ``Q:`` or ``Bot:``.  The hidden state
of a line is its role and whether it begins a turn; what shows is the marker, the line's length and whether
it ends as a question.  The model is counted from lines with known roles.

The best path is found in blocks of lines.  Each block first yields the best score from every state before
it to every state at its end, a short table for each conversation joins these to the states between blocks,
and each block then fills in its own path.  So a conversation of any length spreads over many tasks, and the
path is the same as if it were read at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkline.session import checkpoint_root

ROLES = ("system", "user", "assistant")
#: Even states begin a turn of role ``state // 2``, odd ones continue it.
N_STATES = 2 * len(ROLES)
BLOCK_LINES = 4096
#: Markers in a smaller share of the known lines are read as one unknown marker.
MIN_MARKER_SHARE = 1e-4

#: A role's own markers stand on at least this share of its turns; others, such as ``https:``, belong to the text.
OWN_MARKER_SHARE = 0.01

MARKER = r"\A[\s>*#\[<|]*+([A-Za-z]++)[\]*|>]*\s?[:>|][*\]]*\s*"
FEATURES = ("marker", "size", "question")


def features(line: Column) -> list[Column]:
    """What the model sees of a line: its marker ('' without one), size and final question mark."""
    text = F.coalesce(line, F.lit(""))
    return [F.lower(F.regexp_extract(text, MARKER, 1)).alias("marker"),
            F.least(F.floor(F.log2(F.length(text) + 1)), F.lit(12)).cast("string").alias("size"),
            F.rtrim(text).endswith("?").cast("string").alias("question")]


@dataclass(frozen=True)
class RoleModel:
    """Log probabilities: of the first state, from state to state, and of each feature's values by state."""

    first: np.ndarray
    step: np.ndarray
    seen: dict[str, dict[str, np.ndarray]]

    def own_markers(self) -> list[str]:
        """``role:marker`` of each role's own markers."""
        return [f"{role}:{marker}" for marker, by_state in self.seen["marker"].items() if marker not in ("", "?")
                for r, role in enumerate(ROLES) if by_state[2 * r] >= np.log(OWN_MARKER_SHARE)]

    def scores(self, lines: pd.DataFrame) -> np.ndarray:
        return sum(np.stack([self.seen[f].get(v, self.seen[f]["?"]) for v in lines[f]]) for f in FEATURES)


def train_roles(lines: DataFrame) -> RoleModel:
    """Count a model from ``conv_id, line_no, line, role, turn``; line numbers rise by one.

    Rows without a known role are left out.  Only counts by state reach the driver.
    """
    role = F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")) - 1
    known = lines.where(F.col("role").isin(*ROLES)).select("conv_id", "line_no", "turn", role.cast("int").alias("r"), *features(F.col("line")))
    before = known.select("conv_id", (F.col("line_no") + 1).alias("line_no"), F.col("r").alias("r0"), F.col("turn").alias("turn0"))
    # Whether the line before also began its turn is not needed: a role's two states step alike.
    state = F.col("r") * 2 + F.coalesce((F.col("turn") == F.col("turn0")).cast("int"), F.lit(0))
    counted = known.join(before, ["conv_id", "line_no"], "left").withColumn("state", state).checkpoint()
    first, step = np.ones(N_STATES), np.full((N_STATES, N_STATES), 0.1)
    for r0, s, n in counted.groupBy("r0", "state").count().collect():
        if r0 is None:
            first[s] += n
        else:
            step[2 * r0: 2 * r0 + 2, s] += n
    for r in range(len(ROLES)):  # A turn is only continued in its own role.
        step[[i for i in range(N_STATES) if i // 2 != r], 2 * r + 1] = 1e-9
    first[1::2] = 1e-9
    total, seen = max(counted.count(), 1), {}
    for f in FEATURES:
        table: dict[str, np.ndarray] = {"?": np.full(N_STATES, 0.5)}
        value = F.col(f)
        if f == "marker":
            common = counted.groupBy(f).count().where(F.col("count") >= MIN_MARKER_SHARE * total).select(f, F.lit(True).alias("common"))
            rows = counted.join(common, f, "left")
            value = F.when(F.col("common"), value).otherwise("?")
        else:
            rows = counted
        for v, s, n in rows.groupBy(value.alias("v"), "state").count().collect():
            table.setdefault(v, np.full(N_STATES, 0.5))[s] += n
        sums = sum(table.values())
        seen[f] = {v: np.log(n / sums) for v, n in table.items()}
    return RoleModel(np.log(first / first.sum()), np.log(step / step.sum(axis=1, keepdims=True)), seen)


def _forward(model: RoleModel, scores: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best score of each last state, and the best state before each; ``start`` may hold several rows of scores."""
    best, back = start + scores[0], np.zeros((len(scores), *start.shape), np.int8)
    for i in range(1, len(scores)):
        through = best[..., :, None] + model.step
        back[i] = through.argmax(axis=-2)
        best = through.max(axis=-2) + scores[i]
    return best, back


def recover_turns(lines: DataFrame, model: RoleModel, block_lines: int = BLOCK_LINES) -> DataFrame:
    """``conv_id, turn, role, first_line, text, rendered`` of each turn found in ``conv_id, line_no, line``.

    Lines are read by number, then text; a null number counts as 0 and a null line as empty.  Repeated rows are
    lines of their own, and other columns are not read.  The role's own markers are cut off, and a turn is rendered as ``<|role|>``, its text and ``<|end|>``.  Lines that come before any beginning
    cannot occur: the first line of a conversation always begins a turn.
    """
    checkpoint_root(lines.sparkSession)
    kind = lines.schema["conv_id"].dataType.simpleString()
    number = F.coalesce("line_no", F.lit(0)).cast("long")
    seen = lines.select("conv_id", number.alias("line_no"), F.coalesce("line", F.lit("")).alias("line"),
                        F.floor(number / block_lines).alias("block"), *features(F.col("line")))

    def ordered(part: pd.DataFrame) -> pd.DataFrame:
        return part.sort_values(["line_no", "line"], kind="stable", ignore_index=True)

    def transfer(part: pd.DataFrame) -> pd.DataFrame:
        best, _ = _forward(model, model.scores(ordered(part)), np.vstack([model.step, model.first]))
        return pd.DataFrame({"conv_id": part.conv_id[:1], "block": part.block[:1], "best": [best.ravel().tolist()]})

    def between(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block", ignore_index=True)
        tables = np.array(blocks.best.tolist()).reshape(-1, N_STATES + 1, N_STATES)
        best, back = tables[0, N_STATES], []
        for table in tables[1:]:
            through = best[:, None] + table[:N_STATES]
            back.append(through.argmax(axis=0))
            best = through.max(axis=0)
        leave = [int(best.argmax())]
        for b in reversed(back):
            leave.append(int(b[leave[-1]]))
        leave.reverse()
        return pd.DataFrame({"conv_id": blocks.conv_id, "block": blocks.block, "enter": [-1, *leave[:-1]], "leave": leave})

    def fill(part: pd.DataFrame) -> pd.DataFrame:
        part = ordered(part)
        enter, state = int(part.enter[0]), int(part.leave[0])
        _, back = _forward(model, model.scores(part), model.first if enter < 0 else model.step[enter])
        states = [state]
        for i in range(len(part) - 1, 0, -1):
            states.append(int(back[i][states[-1]]))
        part["state"] = states[::-1]
        part["nth"] = (part.state % 2 == 0).cumsum()
        part["at"] = range(len(part))
        return part[["conv_id", "block", "line_no", "line", "at", "state", "nth"]]

    key = ["conv_id", "block"]
    ends = seen.groupBy(*key).applyInPandas(transfer, f"conv_id {kind}, block long, best array<double>") \
        .groupBy("conv_id").applyInPandas(between, f"conv_id {kind}, block long, enter int, leave int")
    known = ends.select(F.struct(*key).alias("id"), "enter", "leave")
    states = seen.withColumn("id", F.struct(*key)).join(known, "id").drop("id").groupBy(*key).applyInPandas(
        fill, f"conv_id {kind}, block long, line_no long, line string, at int, state int, nth long").checkpoint()
    # One row per block gives the number of turns begun before it.
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begun = states.groupBy(*key).agg(F.max("nth").alias("n")).select(
        F.struct(*key).alias("id"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begun"))
    role = F.get(F.array(*map(F.lit, ROLES)), F.floor(F.col("state") / 2).cast("int"))
    marked = F.concat(role, F.lit(":"), F.lower(F.regexp_extract("line", MARKER, 1))).isin(model.own_markers())
    said = F.when((F.col("state") % 2 == 0) & marked, F.regexp_replace("line", MARKER, "")).otherwise(F.col("line"))
    numbered = states.withColumn("id", F.struct(*key)).join(begun, "id").select(
        "conv_id", (F.col("begun") + F.col("nth") - 1).alias("turn"), F.floor(F.col("state") / 2).alias("r"),
        F.struct("block", "at", "line_no", said.alias("said")).alias("part"))
    turns = numbered.groupBy("conv_id", "turn").agg(F.first("r").alias("r"), F.array_sort(F.collect_list("part")).alias("parts"))
    role = F.get(F.array(*map(F.lit, ROLES)), F.col("r").cast("int"))
    text = F.trim(F.array_join(F.transform("parts", lambda p: p["said"]), "\n"))
    return turns.select("conv_id", "turn", role.alias("role"), F.get("parts", F.lit(0))["line_no"].alias("first_line"), text.alias("text")) \
        .withColumn("rendered", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>")))
