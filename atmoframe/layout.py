"""The fixed vector layout of an atmospheric column.

A row of the wide exports holds one vertical column of atmosphere: 556 input
measures followed by 368 target measures.  Profiles are stored as one column
per level (``name_0`` .. ``name_59``); scalars as one column.  Every operator in
the library takes its widths, names, groups and constants from a ``Layout`` so
that the same code also runs on a smaller layout in tests.

Position ``pos`` counts the inputs first and then the targets.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

# Input profiles stored before the scalars, in export order.
INPUT_PROFILES_HEAD = ("state_t", "state_q0001", "state_q0002", "state_q0003", "state_u", "state_v")

# Input scalars, in export order.
INPUT_SCALARS = (
    "state_ps", "pbuf_SOLIN", "pbuf_LHFLX", "pbuf_SHFLX", "pbuf_TAUX", "pbuf_TAUY", "pbuf_COSZRS",
    "cam_in_ALDIF", "cam_in_ALDIR", "cam_in_ASDIF", "cam_in_ASDIR", "cam_in_LWUP", "cam_in_ICEFRAC",
    "cam_in_LANDFRAC", "cam_in_OCNFRAC", "cam_in_SNOWHLAND",
)

# Input profiles stored after the scalars, in export order.
INPUT_PROFILES_TAIL = ("pbuf_ozone", "pbuf_CH4", "pbuf_N2O")

# Target profiles (tendencies per second), in export order; target k is the
# tendency of input profile k of the head.
TARGET_PROFILES = ("ptend_t", "ptend_q0001", "ptend_q0002", "ptend_q0003", "ptend_u", "ptend_v")

# Target scalars (surface outputs), in export order.
TARGET_SCALARS = (
    "cam_out_NETSW", "cam_out_FLWDS", "cam_out_PRECSC", "cam_out_PRECC",
    "cam_out_SOLS", "cam_out_SOLL", "cam_out_SOLSD", "cam_out_SOLLD",
)

# Water tendencies and the input state each one changes (used by the corrections).
WATER_TARGETS = (("ptend_q0001", "state_q0001"), ("ptend_q0002", "state_q0002"), ("ptend_q0003", "state_q0003"))


@dataclass(frozen=True)
class Layout:
    """Names, widths, column groups and scaling constants of the measure vector."""

    levels: int = 60
    input_profiles_head: tuple[str, ...] = INPUT_PROFILES_HEAD
    input_scalars: tuple[str, ...] = INPUT_SCALARS
    input_profiles_tail: tuple[str, ...] = INPUT_PROFILES_TAIL
    target_profiles: tuple[str, ...] = TARGET_PROFILES
    target_scalars: tuple[str, ...] = TARGET_SCALARS
    water_targets: tuple[tuple[str, str], ...] = WATER_TARGETS
    # Scale floors by column group: groups 0..5 (state profiles) and 7..9
    # (trace gas profiles); every other group divides by its raw std.
    group_floors: tuple[tuple[int, float], ...] = (
        (0, 1e-6), (1, 1e-6), (2, 1e-6), (3, 1e-6), (4, 1e-6), (5, 1e-6),
        (7, 1e-7), (8, 1e-7), (9, 1e-7),
    )
    # Fixed divisor for the cloud-water tendency at levels 12..28, whatever its std.
    scale_override_variable: str = "ptend_q0002"
    scale_override_levels: tuple[int, int] = (12, 28)
    scale_override_value: float = 1e-10
    # Predicted cloud-water tendency replaced at levels 12..27.
    prediction_override_variable: str = "ptend_q0002"
    prediction_override_levels: tuple[int, int] = (12, 27)
    # Seconds between the input and the output state of a snapshot pair.
    step_seconds: float = 1200.0
    # Grid cells per snapshot file.
    cells: int = 384
    # Snapshot variables never used by any measure.
    extra_snapshot_vars: tuple[str, ...] = field(default=("lat", "lon", "ymd", "tod"))

    # ---- names -------------------------------------------------------------------------
    def _expand(self, variables: tuple[str, ...], profile: bool) -> list[str]:
        if not profile:
            return list(variables)
        return [f"{v}_{lvl}" for v in variables for lvl in range(self.levels)]

    @cached_property
    def input_names(self) -> list[str]:
        return (self._expand(self.input_profiles_head, True) + list(self.input_scalars)
                + self._expand(self.input_profiles_tail, True))

    @cached_property
    def target_names(self) -> list[str]:
        return self._expand(self.target_profiles, True) + list(self.target_scalars)

    @cached_property
    def names(self) -> list[str]:
        return self.input_names + self.target_names

    @property
    def n_inputs(self) -> int:
        return len(self.input_names)

    @property
    def n_targets(self) -> int:
        return len(self.target_names)

    @property
    def width(self) -> int:
        return self.n_inputs + self.n_targets

    # ---- column groups --------------------------------------------------------------------
    @cached_property
    def groups(self) -> list[tuple[int, int]]:
        """Half-open position ranges ``[start, end)`` of the column groups, in order.

        Each profile is a group of its own; the input scalars and the target
        scalars are one group each.
        """
        sizes = ([self.levels] * len(self.input_profiles_head) + [len(self.input_scalars)]
                 + [self.levels] * len(self.input_profiles_tail)
                 + [self.levels] * len(self.target_profiles) + [len(self.target_scalars)])
        out, start = [], 0
        for s in sizes:
            out.append((start, start + s))
            start += s
        return out

    @cached_property
    def variables(self) -> list[tuple[str, bool]]:
        """(variable, is_profile) per column group, in group order."""
        return ([(v, True) for v in self.input_profiles_head] + [("input_scalars", False)]
                + [(v, True) for v in self.input_profiles_tail]
                + [(v, True) for v in self.target_profiles] + [("target_scalars", False)])

    @cached_property
    def position_info(self) -> list[dict]:
        """One dict per position: pos, name, role, grp, level (None for scalars), variable."""
        info = []
        for grp, ((start, end), (var, is_profile)) in enumerate(zip(self.groups, self.variables)):
            for pos in range(start, end):
                name = self.names[pos]
                level = pos - start if is_profile else None
                info.append({
                    "pos": pos, "name": name,
                    "role": "input" if pos < self.n_inputs else "target",
                    "grp": grp, "level": level,
                    "variable": var if is_profile else name,
                })
        return info

    def group_of(self, pos: int) -> int:
        return self.position_info[pos]["grp"]

    # ---- positions used by the scaling rule and the corrections -----------------------------
    def target_position(self, variable: str, level: int) -> int:
        """Position among the targets (0-based) of a target profile level."""
        return self.target_names.index(f"{variable}_{level}")

    def input_position(self, variable: str, level: int) -> int:
        return self.input_names.index(f"{variable}_{level}")

    @cached_property
    def scale_override_positions(self) -> list[int]:
        lo, hi = self.scale_override_levels
        return [self.n_inputs + self.target_position(self.scale_override_variable, lvl)
                for lvl in range(lo, hi + 1)]

    @cached_property
    def prediction_override_targets(self) -> list[int]:
        lo, hi = self.prediction_override_levels
        return [self.target_position(self.prediction_override_variable, lvl) for lvl in range(lo, hi + 1)]

    @cached_property
    def water_pairs(self) -> list[tuple[int, int]]:
        """(target position, input position) of every water tendency and its state."""
        pairs = []
        for tvar, svar in self.water_targets:
            for lvl in range(self.levels):
                pairs.append((self.target_position(tvar, lvl), self.input_position(svar, lvl)))
        return pairs

    @cached_property
    def level_sequence_channels(self) -> list[str]:
        """Profiles laid out as channels of the level sequence (head then tail)."""
        return list(self.input_profiles_head) + list(self.input_profiles_tail)


DEFAULT_LAYOUT = Layout()
