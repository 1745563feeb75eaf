"""Frozen configuration of the insolvency case-lifecycle model.

Every code, window and cutoff the pipeline uses lives here so a caller can
re-aim the engine (another court system, another law) by passing a modified
copy instead of editing the jobs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class CaseModel:
    # Case classes of the national procedural table.
    reorganisation_class: int = 129
    out_of_court_class: int = 128
    bankruptcy_class: int = 108
    claim_class: int = 111
    objection_class: int = 114
    legacy_claim_class: int = 38
    relief_classes: tuple[int, ...] = (12134, 12084)
    appeal_class: int = 202

    # Governing law: filings on or after the cutoff follow the current law.
    law_cutoff: dt.date = dt.date(2005, 6, 9)
    current_law_label: str = "Lei 11.101/2005"
    legacy_law_label: str = "Lei 7.661/1945 (legado)"

    # Event codes used outside the rule table.
    proxy_grant_code: int = 11010
    proxy_window_days: tuple[int, int] = (15, 180)
    discharge_code: int = 22
    label_codes: tuple[int, ...] = (202, 22, 456, 12444, 11010)

    # Stay period limit in days and the as-of date of age-based reports.
    stay_limit_days: int = 180
    as_of: dt.date = dt.date(2026, 9, 1)

    # Calendar dimension range.
    calendar_start: dt.date = dt.date(1995, 1, 1)
    calendar_end: dt.date = dt.date(2027, 12, 31)

    # Collection scope: filing date floor and insolvency subject codes.
    collection_since: dt.date = dt.date(1995, 1, 1)
    collection_subjects: tuple[int, ...] = (4992, 4993, 4994, 4995, 4996, 4997)

    # Lower-cased substrings that mark a specialised insolvency court.
    specialised_patterns: tuple[str, ...] = ("falencia", "empresarial", "recupera")
    # Whether "Vara de Falências" counts as specialised too.
    ignore_accents: bool = False

    # First and last characters of the case number parts that tie a child case to its parent.
    link_positions: tuple[tuple[int, int], ...] = ((1, 7), (17, 20))

    # Milestone categories assigned by the default rule table.
    categories: dict[str, str] = field(
        default_factory=lambda: {
            "confirmation": "homologacao_plano",
            "decree": "decretao_falencia",
            "extinction": "extincao",
            "closure": "encerramento",
            "grant_textual": "processamento_rj",
            "grant_strict": "deferimento_estrito",
            "relief": "tutela_urgencia",
            "relief_granted": "tutela_deferida",
            "relief_denied": "tutela_indeferida",
        }
    )

    # Labels of the grant source and of the outcome.
    grant_sources: tuple[str, str, str] = (
        "r9_despacho_textual",
        "tpu12444_deferimento",
        "proxy11010_expediente",
    )
    open_outcome: str = "ativo"

    @property
    def child_classes(self) -> tuple[int, ...]:
        return (
            self.claim_class,
            self.objection_class,
            self.legacy_claim_class,
            *self.relief_classes,
            self.appeal_class,
        )

    @property
    def insolvency_classes(self) -> tuple[int, int, int]:
        return (self.reorganisation_class, self.bankruptcy_class, self.out_of_court_class)

    def with_changes(self, **changes) -> "CaseModel":
        return replace(self, **changes)


DEFAULT = CaseModel()
