"""Tables maintained by the provisional streaming jobs alongside the main warehouse tables."""

from larder.streaming import ingest, matching, totals
from larder.warehouse.tables import build_quarantine_table

LIVE_TABLES = [
    ingest.FIRST_TIPS,
    build_quarantine_table(ingest.FIRST_TIPS),
    ingest.RESTAURANT_SIGHTINGS,
    ingest.RESTAURANT_HISTORY,
    matching.CLOSED_ORDERS,
    matching.TRANSACTIONS,
    matching.SALE_MATCHES,
    totals.RESTAURANT_DAYS.records,
    totals.RESTAURANT_DAYS.totals,
    totals.COURIER_MONTHS.records,
    totals.COURIER_MONTHS.totals,
    totals.OUTBOX_VOLUME,
]
