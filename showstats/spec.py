"""Frozen settings of the daily statistics jobs.

Every value that defines a metric lives here so that a deployment can change
endpoints, currencies or the business time offset without touching job code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Business time offset of the product: days are cut at midnight +08:00.
DEFAULT_OFFSET_SECONDS = 8 * 3600

# Request prefixes that mark authentication events in the access log.
LOGIN_PREFIX = "POST /v1/passport/login"
REG_USER_PREFIX = "POST /v1/passport/reg_user"
REG_DEVICE_PREFIX = "POST /v1/passport/reg_device"

# The HTTP status text that counts as a successful request.
SUCCESS_STATUS = "200"

# Gift currencies reported as their own columns.
REPORTED_CURRENCIES = ("vcy", "vfc")

# Show types reported by the daily report (normal_show, paid_show) and by the
# per-type show counts.
NORMAL_SHOW_TYPE = "live"
PAID_SHOW_TYPE = "paid"
SHOW_TYPES = ("live", "paid", "private")

# Game ids: 1 is cheating dice, 2 is question and answer.
CHEATING_DICE_GAME = 1
QNA_GAME = 2

# App builds of robot accounts, left out of total_user.
ROBOT_APP_IDS = ("com.streamapp.robot.android", "com.streamapp.robot.ios")

# Log file naming: the live file is BASE, rotated archives BASE-YYYYMMDD.gz.
LOG_BASE_NAME = "access.log"

# Auth tokens of at most this many UTF-8 bytes carry no identity.
SHORT_TOKEN_BYTES = 37


@dataclass(frozen=True)
class ReportSpec:
    """Everything a report needs to know besides its inputs."""

    offset_seconds: int = DEFAULT_OFFSET_SECONDS
    recharge_shift_hours: int = 8
    login_prefix: str = LOGIN_PREFIX
    reg_user_prefix: str = REG_USER_PREFIX
    reg_device_prefix: str = REG_DEVICE_PREFIX
    success_status: str = SUCCESS_STATUS
    currencies: tuple[str, ...] = REPORTED_CURRENCIES
    normal_show_type: str = NORMAL_SHOW_TYPE
    paid_show_type: str = PAID_SHOW_TYPE
    cheating_dice_game: int = CHEATING_DICE_GAME
    qna_game: int = QNA_GAME
    robot_app_ids: tuple[str, ...] = field(default=ROBOT_APP_IDS)
    log_base_name: str = LOG_BASE_NAME
    # Width of the time buckets that split rooms for interval joins.
    interval_bucket_hours: int = 1


DEFAULT_SPEC = ReportSpec()
