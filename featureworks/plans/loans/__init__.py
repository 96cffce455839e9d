"""Jobs for vehicle loans and their default risk."""
