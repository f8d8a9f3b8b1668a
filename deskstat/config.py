"""Fixed rules of extraction and reporting, kept in one place."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Rules:
    """Markers, tokens and caps that decide how mail is read and reported."""

    # Literals removed from raw subjects, one after the other, in this order.
    subject_tokens: tuple[str, ...] = (
        ",", "'", '"', "[EXT] ", "RE:", "FW:", "Input needed: ", "Re: ", "R:", "[EXT]: ",
    )
    crm_marker: str = "(#"
    crm_id_separator: str = "- "
    crm_id_end: str = ")"
    request_marker: str = "REQ-"
    request_id_length: int = 8
    # Raw-subject texts of bounce and recall notices, which extraction skips.
    notice_markers: tuple[str, ...] = ("Undeliverable:", "Message Recall")
    mail_item_class: int = 43
    legacy_prefix: str = "ESCM"
    unknown_sender: str = "unknown"
    internal_sender: str = "internal"
    archive_folder_pattern: str = r"^\* Archive ([0-9]{4})$"
    archive_parent_name: str = "Inbox"
    direct_marker: str = "Direct Replies"
    media_marker: str = "Media"
    additional_marker: str = "Additional"
    spam_markers: tuple[str, ...] = ("Spam", "spam")
    # Ticket ids that the staged message file uses for "no id".
    missing_ids: tuple[str, ...] = ("", "NA", "nan", "NaN")
    media_cap_days: int = 15
    close_cap_days: int = 30
    area_cap_days: int = 40
    histogram_bin_hours: int = 2
    histogram_last_edge_hours: int = 58
    time_format: str = "yyyy/MM/dd HH:mm:ss"
    excluded_folders: tuple[str, ...] = field(default_factory=tuple)


DEFAULT_RULES = Rules()

DAY_SECONDS = 86400

# The report's KPI labels, in report order.
KPI_LABELS: tuple[str, ...] = (
    "N. of emails (internal exchanges included)",
    "N. of distinct queries (queries without ID not counted)",
    "N. of queries from CRM",
    "N. of follow-ups",
    "N. of final replies (follow-ups included)",
    "N. of direct replies to user (without help of BA)",
    "Relative n. of direct replies",
    "N. of media queries",
    "Average time needed to close a query",
)

# Header of the 14-column message file, in file order.
MESSAGE_CSV_HEADER: tuple[str, ...] = (
    "Received Time", "ID", "Subject", "Sender", "Recipients", "Body", "CC", "Full path",
    "conversationID", "is_final_reply", "is_direct_reply", "is_media", "is_crm", "months",
)
