"""Jobs for resort reservations and guest spend."""
