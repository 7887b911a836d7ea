"""End-to-end jobs that read raw inputs and write tables: silver rebuilds,
landing of raw payloads, the five-minute refresh, registry building, the
data-lake layout and map layers."""
