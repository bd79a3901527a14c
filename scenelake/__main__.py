from scenelake.cli import main

main()
