"""Jobs for image files and their class labels."""
