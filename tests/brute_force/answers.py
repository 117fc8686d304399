"""Brute-force reference implementations of the queries on submitted answers."""

import re
from collections import Counter, defaultdict
from datetime import datetime
from functools import cache
from itertools import combinations, pairwise
from statistics import fmean

from hintlens.plans.common_sql import WITH_EVENTS
from tests.brute_force import (
    EPISODE,
    QUESTION_KEY,
    arithmetic,
    read_distinct_rows,
    group_rows,
    pick,
)
from tests.compare import run_sql

CORRECT_SIGNATURE = "['R']"


@cache
def signed(data: str) -> list[dict]:
    rows = read_distinct_rows(data, "submissions")
    for row in rows:
        texts = row["expected"], row["attempt"]
        row.update(
            correct=arithmetic.correct(*texts),
            signature=arithmetic.signature(*texts),
            pairs=arithmetic.pairs(*texts),
        )
    return sorted(
        rows, key=lambda row: (row["ts"] or datetime.max, row["submission_id"])
    )


def read_incorrect_submissions(data: str) -> list[dict]:
    incorrect_rows = [row for row in signed(data) if row["correct"] is False]
    return [
        {**row, "attempt_text": row["attempt"].replace(" ", "")}
        for row in incorrect_rows
    ]


def _count_distinct_students(rows: list[dict]) -> int:
    return len({row["username"] for row in rows} - {None})


def expression_nodes(data):
    for row in signed(data):
        for side in ("expected", "attempt"):
            for node in arithmetic.nodes(row[side]):
                yield {
                    "submission_id": row["submission_id"],
                    "side": side,
                    **node._asdict(),
                }


def grade_submissions(data):
    for row in signed(data):
        values = {
            f"{side}_value": arithmetic.value(row[side])
            for side in ("expected", "attempt")
        }
        yield {
            "submission_id": row["submission_id"],
            **values,
            "correct": row["correct"],
        }


def label_errors(data):
    for row in read_incorrect_submissions(data):
        label = arithmetic.label(row["expected"], row["attempt"])
        yield {"submission_id": row["submission_id"], "label": label}


def match_subexpressions(data):
    for row in signed(data):
        for e, a in row["pairs"]:
            yield dict(
                submission_id=row["submission_id"],
                path=e.path,
                value=e.value,
                expected_text=e.text,
                attempt_path=a.path,
                attempt_text=a.text,
            )


def cluster_answers(data):
    for members in group_rows(signed(data), *QUESTION_KEY, "signature").values():
        for pos, row in enumerate(members):
            matches = [
                dict(
                    path=e.path,
                    value=e.value,
                    expected_text=e.text,
                    attempt_text=a.text,
                )
                for e, a in row["pairs"]
            ]
            yield dict(
                pick(row, "submission_id", *QUESTION_KEY, "signature"),
                pos=pos,
                cluster_size=len(members),
                matches=matches if row["signature"].startswith("[") else None,
            )


def write_cluster_files(data):
    for (*_, signature), members in group_rows(
        signed(data), *QUESTION_KEY, "signature"
    ).items():
        if signature not in ("Invalid", "No_Match"):
            matched_rows = members if signature.startswith("[") else []
            yield dict(
                pick(members[0], *QUESTION_KEY, "signature"),
                records=len(members),
                matches=sum(len(row["pairs"]) for row in matched_rows),
                usernames=_count_distinct_students(matched_rows),
            )


def stream_cluster_sizes(data):
    for members in group_rows(signed(data), *QUESTION_KEY, "signature").values():
        timestamps = [row["ts"] for row in members if row["ts"]]
        yield dict(
            pick(members[0], *QUESTION_KEY, "signature"),
            members=len(members),
            first_ts=min(timestamps, default=None),
            last_ts=max(timestamps, default=None),
            example_id=min(row["submission_id"] for row in members),
        )


def common_wrong_answers(data):
    for rows in group_rows(
        read_incorrect_submissions(data), *QUESTION_KEY, "expected"
    ).values():
        answers = group_rows(rows, "attempt_text").items()
        ranked = sorted(
            (-_count_distinct_students(group), -len(group), text)
            for (text,), group in answers
        )
        for rank, (neg_students, neg_submissions, text) in enumerate(
            ranked[:5], start=1
        ):
            yield dict(
                pick(rows[0], *QUESTION_KEY, "expected"),
                answer_rank=rank,
                attempt_text=text,
                students=-neg_students,
                submissions=-neg_submissions,
            )


def _build_mistake_template(row: dict) -> str:
    numbers = [float(number) for number in re.findall("[0-9.]+", row["expected"])]
    placeholders = {number: f"#{numbers.index(number) + 1}" for number in numbers}
    text = row["attempt_text"].replace("[", "(").replace("]", ")")
    return re.sub(
        "[0-9.]+", lambda match: placeholders.get(float(match.group()), "?"), text
    )


def mistake_templates(data):
    templated = [
        {**row, "template": _build_mistake_template(row)}
        for row in read_incorrect_submissions(data)
    ]
    for rows in group_rows(templated, *QUESTION_KEY, "template").values():
        yield dict(
            pick(rows[0], *QUESTION_KEY, "template"),
            submissions=len(rows),
            variants=len({row["expected"] for row in rows}),
            students=_count_distinct_students(rows),
            example_id=min(row["submission_id"] for row in rows),
        )


def subexpression_miss_rates(data):
    for rows in group_rows(read_incorrect_submissions(data), *QUESTION_KEY).values():
        match_flags_by_path = defaultdict(list)
        for row in rows:
            matched_prefixes = tuple(e.path + "." for e, _ in row["pairs"])
            for node in arithmetic.nodes(row["expected"]):
                match_flags_by_path[node.path].append(
                    (node.path + ".").startswith(matched_prefixes)
                )
        for path, match_flags in match_flags_by_path.items():
            yield dict(
                pick(rows[0], *QUESTION_KEY),
                path=path,
                submissions=len(match_flags),
                found=sum(match_flags),
                miss_rate=1 - fmean(match_flags),
            )


def borrowed_answers(data):
    for rows in group_rows(signed(data), *QUESTION_KEY).values():
        variants = {
            row["expected"] for row in rows if arithmetic.nodes(row["expected"])
        }
        for row in (row for row in rows if row["correct"] is False):
            value = arithmetic.value(row["attempt"])
            matches = [
                text
                for text in variants
                if arithmetic.close(arithmetic.value(text), value)
            ]
            if matches:
                yield dict(
                    pick(row, "submission_id", *QUESTION_KEY, "username"),
                    attempt_value=value,
                    variants=len(matches),
                    other_expected=min(matches),
                )


def _build_submission_sequences(data: str) -> list[list[dict]]:
    sorted_rows = [
        row for row in signed(data) if row["username"] is not None and row["ts"]
    ]
    return list(group_rows(sorted_rows, "username", *QUESTION_KEY).values())


def signature_transitions(data):
    transitions = [
        dict(
            pick(previous, *QUESTION_KEY),
            from_signature=previous["signature"],
            to_signature=current["signature"],
            gap=(current["ts"] - previous["ts"]).total_seconds(),
        )
        for sequence in _build_submission_sequences(data)
        for previous, current in pairwise(sequence)
    ]
    for outgoing in group_rows(transitions, *QUESTION_KEY, "from_signature").values():
        for group in group_rows(outgoing, "to_signature").values():
            yield dict(
                pick(group[0], *QUESTION_KEY, "from_signature", "to_signature"),
                moves=len(group),
                share=len(group) / len(outgoing),
                mean_gap_s=fmean(transition["gap"] for transition in group),
            )


def expected_tries_to_correct(data):
    chains = defaultdict(lambda: defaultdict(Counter))
    for sequence in _build_submission_sequences(data):
        path = [row["signature"] for row in sequence]
        path = (
            path[: path.index(CORRECT_SIGNATURE) + 1]
            if CORRECT_SIGNATURE in path
            else [*path, "quit"]
        )
        for src, dst in pairwise(path):
            chains[tuple(sequence[0][column] for column in QUESTION_KEY)][src][dst] += 1
    for question, chain in chains.items():
        solve_probs = {**dict.fromkeys(chain, 0.0), CORRECT_SIGNATURE: 1.0, "quit": 0.0}
        tries = {**dict.fromkeys(chain, 0.0), CORRECT_SIGNATURE: 0.0, "quit": -1.0}
        previous_estimates = None
        while previous_estimates != (solve_probs, tries):
            previous_estimates = dict(solve_probs), dict(tries)
            for src, counts in chain.items():
                solve_probs[src] = (
                    sum(n * solve_probs[dst] for dst, n in counts.items())
                    / counts.total()
                )
                tries[src] = (
                    sum(n * (1 + tries[dst]) for dst, n in counts.items())
                    / counts.total()
                )
        for src, counts in chain.items():
            yield dict(
                zip(QUESTION_KEY, question),
                signature=src,
                visits=counts.total(),
                solve_probability=solve_probs[src],
                further_tries=tries[src],
            )


def answer_sharing_groups(data):
    shared_answer_counts = Counter()
    for rows in group_rows(
        read_incorrect_submissions(data), *QUESTION_KEY, "attempt"
    ).values():
        usernames = sorted({row["username"] for row in rows} - {None, "guest"})
        if len(usernames) <= 5:
            shared_answer_counts.update(combinations(usernames, 2))
    adjacency = defaultdict(set)
    for (user_a, user_b), count in shared_answer_counts.items():
        if count >= 3:
            adjacency[user_a].add(user_b)
            adjacency[user_b].add(user_a)
    for username, neighbours in adjacency.items():
        component, frontier = set(), {username}
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[user] for user in frontier)) - component
        yield dict(
            username=username,
            links=len(neighbours),
            group_name=min(component),
            group_size=len(component),
        )


def _read_events(data: str) -> list[dict]:
    return run_sql(data, f"{WITH_EVENTS} SELECT * FROM event ORDER BY seq")


def _is_graded_try(event: dict) -> bool:
    return event["is_try"] and event["grade"] is not None


def regrade_disagreements(data):
    for event in filter(_is_graded_try, _read_events(data)):
        regraded_correct = arithmetic.correct(event["answer"], event["attempt"])
        if regraded_correct is not None and regraded_correct != event["is_correct"]:
            yield dict(
                pick(event, *EPISODE, "seq", "score"),
                expected_value=arithmetic.value(event["answer"]),
                attempt_value=arithmetic.value(event["attempt"]),
                verdict="under_marked" if regraded_correct else "over_marked",
            )


def hint_effect_by_signature(data):
    mistakes = []
    for events in group_rows(_read_events(data), *EPISODE).values():
        hint_seqs = [event["seq"] for event in events if event["is_hint"]]
        mistakes += [
            dict(
                pick(current_try, *QUESTION_KEY),
                signature=arithmetic.signature(
                    current_try["answer"], current_try["attempt"]
                ),
                hinted=any(
                    current_try["seq"] < seq < next_try["seq"] for seq in hint_seqs
                ),
                fixed=next_try["is_correct"],
            )
            for current_try, next_try in pairwise(filter(_is_graded_try, events))
            if current_try["is_wrong"]
        ]
    for rows in group_rows(mistakes, *QUESTION_KEY, "signature", "hinted").values():
        fixed_flags = [row["fixed"] for row in rows]
        yield dict(
            pick(rows[0], *QUESTION_KEY, "signature", "hinted"),
            mistakes=len(rows),
            fixed_next=sum(fixed_flags),
            fix_rate=fmean(fixed_flags),
        )
