"""Column expressions for subjects, bodies, addresses, paths and flags.

Every substring test here is case-sensitive and unanchored, and nothing is
trimmed, because the message file keeps text exactly as extraction cut it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskstat.config import DEFAULT_RULES, Rules


def _lit(text: str) -> Column:
    return F.lit(text)


def contains_any(col: Column, needles: tuple[str, ...]) -> Column:
    """True when ``col`` holds any needle; NULL text counts as no match."""
    test = F.lit(False)
    for needle in needles:
        test = test | col.contains(needle)
    return F.coalesce(test, F.lit(False))


def clean_subject(subject: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Remove each subject token everywhere, one token after the other.

    Order matters: an earlier removal can create a later match, so this is a
    fold of plain replacements, not one alternation.
    """
    out = subject
    for token in rules.subject_tokens:
        out = F.replace(out, _lit(token), _lit(""))
    return out


def parse_ticket(clean: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Ticket id, cut subject, CRM flag and malformed flag of a cleaned subject.

    A CRM subject carries ``(#<system> - <id>)``: the id is the text between
    the first and second ``(#``, then between the first and second ``- ``,
    then before the first ``)``. A CRM subject without ``- `` is malformed.
    Otherwise ``REQ-`` plus up to eight characters is a request id. The
    subject is cut before the marker. Returns a struct.
    """
    crm = re.escape(rules.crm_marker)
    req = re.escape(rules.request_marker)
    sep = re.escape(rules.crm_id_separator)
    is_crm = F.coalesce(clean.contains(rules.crm_marker), F.lit(False))
    is_req = clean.contains(rules.request_marker)
    crm_segment = F.get(F.split(clean, crm, -1), 1)
    crm_tail = F.get(F.split(crm_segment, sep, -1), 1)
    crm_id = F.substring_index(crm_tail, rules.crm_id_end, 1)
    req_id = F.concat(
        _lit(rules.request_marker),
        F.substring(F.get(F.split(clean, req, -1), 1), 1, rules.request_id_length),
    )
    malformed = is_crm & crm_tail.isNull()
    ticket = (
        F.when(malformed, F.lit(None))
        .when(is_crm, crm_id)
        .when(is_req, req_id)
    )
    cut = (
        F.when(malformed, F.lit(None))
        .when(is_crm, F.substring_index(clean, rules.crm_marker, 1))
        .when(is_req, F.substring_index(clean, rules.request_marker, 1))
        .otherwise(clean)
    )
    return F.struct(
        F.nullif(ticket, _lit("")).alias("ticket_id"),
        cut.alias("subject_cut"),
        is_crm.alias("is_crm"),
        F.coalesce(malformed, F.lit(False)).alias("malformed"),
    )


def clean_body(body: Column) -> Column:
    """Drop every double quote; line breaks and all other text stay."""
    return F.replace(body, _lit('"'), _lit(""))


def normalize_path(path: Column) -> Column:
    """Folder path as extraction writes it: ``%2F`` becomes a pipe, nothing else."""
    return F.replace(path, _lit("%2F"), _lit("|"))


def legacy_alias(address: Column) -> Column:
    """Text after the last ``/`` and then after the last ``=`` of an address."""
    return F.substring_index(F.substring_index(address, "/", -1), "=", -1)


def is_legacy_alias(alias: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """An alias whose first four characters, upper-cased, are the legacy prefix."""
    n = len(rules.legacy_prefix)
    return F.coalesce(F.upper(F.left(alias, F.lit(n))) == rules.legacy_prefix, F.lit(False))


def recipients_text(pieces: Column, sender: Column) -> Column:
    """Join recipient pieces with ``; ``, cut out the sender text, then every `` ;``.

    The sender is removed as a substring (``s@x`` is cut out of ``ops@x``),
    which is why a plain ``array_remove`` would give other groups. An empty
    result becomes NULL.
    """
    joined = F.array_join(pieces, "; ")
    without_sender = F.when(
        F.coalesce(sender, _lit("")) == "", joined
    ).otherwise(F.replace(joined, sender, _lit("")))
    return F.nullif(F.replace(without_sender, _lit(" ;"), _lit("")), _lit(""))


def is_spam_path(path: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return contains_any(path, rules.spam_markers)


def in_regular_scope(path: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Outside ``Additional`` and ``Media`` paths (``Median`` is outside too)."""
    return ~contains_any(path, (rules.additional_marker, rules.media_marker))


def is_direct_path(path: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return F.coalesce(path.contains(rules.direct_marker), F.lit(False))


def is_media_path(path: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return F.coalesce(path.contains(rules.media_marker), F.lit(False))


def area_of(path: Column) -> Column:
    """Business area: the last backslash-separated segment, unchanged."""
    return F.substring_index(path, "\\", -1)


def thread_key(ticket_id: Column, conversation_id: Column) -> Column:
    """The ticket id when present, else the conversation id."""
    return F.coalesce(ticket_id, conversation_id)
