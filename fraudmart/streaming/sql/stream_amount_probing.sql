-- uses: successful_probes
SELECT * FROM successful_probes
