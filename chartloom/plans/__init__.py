"""End-to-end, multi-stage pipelines that can be rerun or resumed."""
