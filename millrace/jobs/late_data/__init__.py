"""Jobs for late-arriving data: corrections, archiving and reconciliation."""
