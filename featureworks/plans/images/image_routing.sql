SELECT image, if(listed_in = 'test', 'test', 'images_' || category) AS folder,
    octet_length(file_bytes) AS n_bytes, sha256(file_bytes) AS sha256
FROM image_files
WHERE file_bytes IS NOT NULL AND (listed_in = 'test' OR (listed_in = 'train' AND category BETWEEN 1 AND 5))
