"""Jobs for messenger accounts and chat activity between contacts."""
